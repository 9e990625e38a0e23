"""Toxicity grades by cumulative-link ordinal regression on the words that texts hold.

One weight for each word, or beginning of one, serves all grades; ascending thresholds part them, so
P(grade > k) is the logistic of the text's total weight less threshold k.  The
expected severity is the sum of these probabilities.

Labels say toxic or not.  Training grades a toxic text by how many different
words that mark toxic texts it holds: one gives grade 1, two grade 2, more grade 3.
A word counts once, together with its beginnings.

Defined results: null and empty texts hold no words and get the lowest severity;
repeated rows get equal scores; with no labels, or one kind only, severity is
zero; an empty table gives an empty result; other columns are never read.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import labelled

SAMPLE_ROWS = 12_000
VOCABULARY = 50_000
GRADES = 3
STEPS = 400
_WORD = re.compile(r"\w+")


def word_parts(text: str) -> Counter:
    """The different words of a text in lower case, and their first three to five letters."""
    words = set(_WORD.findall(text.lower()))
    return Counter(words | {f"{w[:n]}-" for w in words for n in (3, 4, 5) if len(w) > n})


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each k from 0."""
        total = sum(self.weights[w] for w in self.weights.keys() & word_parts(text or "").keys())
        return _sigmoid(total - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def marks_toxicity(n: np.ndarray, toxic: np.ndarray, all_n: int, all_toxic: int,
                   lift: float = 2.0, deviations: float = 4.0) -> np.ndarray:
    """Which features are clearly more common in toxic texts: by ``lift``, and by ``deviations`` of the difference.

    ``n`` texts hold each feature, ``toxic`` of them toxic ones.
    """
    n1, n0 = max(all_toxic, 1), max(all_n - all_toxic, 1)
    share = n / all_n
    error = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)) + 1e-12
    with1, with0 = toxic / n1, (n - toxic) / n0
    return (with1 >= lift * with0) & (with1 - with0 >= deviations * error)


def fit(rows: np.ndarray, words: np.ndarray, size: int, grade: np.ndarray,
        decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``size`` words and ascending thresholds of greatest likelihood, by Adam.

    Text ``rows[k]`` holds word ``words[k]``.
    """
    n, top = len(grade), int(grade.max())
    # The first threshold, then logarithms of the steps between them, keep their order.
    p = np.concatenate([np.zeros(size), [1.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, STEPS + 1):
        w, first, gaps = p[:size], p[size], np.exp(p[size + 1:])
        cuts = first + np.concatenate([[0.0], np.cumsum(gaps)])
        total = np.bincount(rows, w[words], minlength=n)
        above = np.column_stack([np.ones(n), _sigmoid(total[:, None] - cuts), np.zeros(n)])
        likely = np.maximum(above[np.arange(n), grade] - above[np.arange(n), grade + 1], 1e-12)
        slope = above * (1 - above)                       # of P(grade > k) by the total weight
        upper, lower = slope[np.arange(n), grade] / likely, slope[np.arange(n), grade + 1] / likely
        by_cut = np.array([upper[grade == k + 1].sum() - lower[grade == k].sum() for k in range(top)]) / n
        back = np.concatenate([-np.bincount(words, (upper - lower)[rows], minlength=size) / n + decay * w, [by_cut.sum()],
                               gaps * np.cumsum(by_cut[::-1])[::-1][1:]])
        mean, square = 0.9 * mean + 0.1 * back, 0.999 * square + 0.001 * back ** 2
        p = p - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    first, gaps = p[size], np.exp(p[size + 1:])
    return p[:size], first + np.concatenate([[0.0], np.cumsum(gaps)])


def marking_words(rows: np.ndarray, words: np.ndarray, vocabulary: dict[str, int], texts: int) -> np.ndarray:
    """How many different words each text holds, as ``rows`` and ``words`` of `fit`; beginnings count with their word."""
    begins = {i: {vocabulary[b] for b in word_parts(w.rstrip("-")) if b.endswith("-") and b in vocabulary}
              for w, i in vocabulary.items()}
    held = np.split(words, np.cumsum(np.bincount(rows, minlength=texts))[:-1])
    return np.array([len(set(h).difference(*(begins[i] for i in h))) for h in held])


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SeverityModel:
    """A model of ``labels.toxic`` from at most ``rows`` labelled texts; fold 0 is left out."""
    s = labelled.draw(docs, labels, "toxic", rows, VOCABULARY, word_parts, wanted=marks_toxicity)
    if not s.vocabulary or len(set(s.label)) < 2:
        return SeverityModel({}, np.full(GRADES, np.inf))
    grade = np.where(s.label == 1, np.clip(marking_words(s.rows, s.words, s.vocabulary, len(s.label)), 1, GRADES), 0)
    weights, thresholds = fit(s.rows, s.words, len(s.vocabulary), grade)
    return SeverityModel(dict(zip(s.vocabulary, map(float, weights))), thresholds)


def severity(model: SeverityModel, text: Column) -> Column:
    """expected_severity, and score: the probability of any toxicity."""
    @F.pandas_udf("expected_severity double, score double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        above = np.array([model.above(t) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"expected_severity": above.sum(axis=1), "score": above[:, 0]})
    return grade(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, and whether it is more likely toxic than not."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    graded = docs.select("doc_id", (labelled.fold() == 0).alias("held_out"), severity(model, F.col("text")).alias("s"))
    return graded.select("doc_id", "held_out", "s.*", (F.col("s.score") >= 0.5).alias("toxic"))
