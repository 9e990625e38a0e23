"""Text quality from random-indexing word vectors and a small neural network.

Every text of a bounded labelled sample gets a sparse random vector, and a word's
vector is the sum of those of the texts that hold it.  A document is the mean
vector of its words.  A network of two layers scores it, and a temperature
fitted on rows that the network has not seen makes the scores probabilities.

Defined results: null and empty texts have the vector zero and get its score;
repeated rows get equal scores; with no labels, or one kind only, every text
scores the smoothed share of good labels; an empty table gives an empty result;
other columns are never read.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import labelled

SAMPLE_ROWS = 10_000
VOCABULARY = 20_000
DIMENSIONS = 64
HIDDEN = 24
STEPS = 600
ACCEPTED = 0.3


_TOKEN = re.compile(r"\w+|[^\w\s]+")


def tokens(text: str) -> Counter:
    """Words and runs of marks; a word right after itself also counts as " again"."""
    found = _TOKEN.findall(text)
    counts = Counter(found)
    counts[" again"] = sum(map(eq, found, islice(found, 1, None)))
    return +counts


def shape(token: str) -> str:
    """What stands for rare tokens. Tokens hold no space, so the names of shapes never clash with them."""
    if token.isdigit():
        return " digits"
    if token.isalpha():
        return " upper" if token.isupper() and len(token) > 1 else " title" if token[0].isupper() else " lower"
    return " mixed" if token[0].isalnum() else " marks"


@dataclass
class QualityNet:
    """Word vectors, layers and temperature; ``layers`` is None for a constant score."""
    vocabulary: dict[str, int]
    vectors: np.ndarray
    layers: tuple | None
    temperature: float
    constant: float

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        if self.layers is None:
            return np.full(len(pooled), self.constant)
        return _sigmoid(_forward(pooled, self.layers)[1] / self.temperature)

    def pool(self, text: str | None) -> np.ndarray:
        found = labelled.counted(text, self.vocabulary, tokens, shape)
        if not found:
            return np.zeros(self.vectors.shape[1])
        n = np.fromiter(found.values(), float, len(found))
        return n @ self.vectors[np.fromiter(found, np.int64, len(found))] / n.sum()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(x: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2


def _loss(logit: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logit) - y * logit))


def fit_layers(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, decay: float = 1e-4) -> tuple:
    """Two layers fitted to all rows by Adam."""
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, STEPS + 1):
        hidden, logit = _forward(x, layers)
        error = (_sigmoid(logit) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        for i, slope in enumerate((x.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
            slope = slope + decay * layers[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - 0.01 * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityNet:
    """A model of ``labels.quality`` from at most ``rows`` labelled texts; fold 0 is left out, fold 4 sets the temperature."""
    s = labelled.draw(docs, labels, "quality", rows, VOCABULARY, tokens, shape)
    good = (s.label.sum() + 1) / (len(s.label) + 2)
    rng = np.random.default_rng(11)
    index = rng.choice([-1.0, 0.0, 1.0], (len(s.label), DIMENSIONS), p=[0.1, 0.8, 0.1])
    vectors = np.zeros((len(s.vocabulary), DIMENSIONS))
    for d in range(DIMENSIONS):
        vectors[:, d] = np.bincount(s.words, index[s.rows, d], minlength=len(vectors))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    fit = s.fold != 4
    if len(set(s.label[fit])) < 2:
        return QualityNet(s.vocabulary, vectors, None, 1.0, good)
    pooled, total = np.zeros((len(s.label), DIMENSIONS)), np.bincount(s.rows, s.counts, minlength=len(s.label))
    for d in range(DIMENSIONS):
        pooled[:, d] = np.bincount(s.rows, s.counts * vectors[s.words, d], minlength=len(s.label))
    pooled /= np.maximum(total, 1)[:, None]
    # The network learns on columns of equal spread; its first layer then takes them as they are.
    middle, spread = pooled[fit].mean(0), pooled[fit].std(0) + 1e-9
    w1, b1, w2, b2 = fit_layers((pooled[fit] - middle) / spread, s.label[fit], rng)
    layers = (w1 / spread[:, None], b1 - (middle / spread) @ w1, w2, b2)
    rest = ~fit if (~fit).any() else fit
    logit = _forward(pooled[rest], layers)[1]
    temperature = min(np.geomspace(0.25, 16, 49), key=lambda t: _loss(logit / t, s.label[rest]))
    return QualityNet(s.vocabulary, vectors, layers, float(temperature), good)


def quality_score(model: QualityNet, text: Column) -> Column:
    """0 to 1, higher for better texts."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        pooled = np.array([model.pool(t) for t in texts]).reshape(len(texts), -1)
        return pd.Series(model.scores(pooled))
    return score(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; ``held_out`` marks those whose labels were never used."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = docs.select("doc_id", (labelled.fold() == 0).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
