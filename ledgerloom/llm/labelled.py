"""Bounded samples of labelled texts as sparse word counts, for models trained on the driver."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counts the features of a text; and names what stands for a feature that is not in the vocabulary.
Features = Callable[[str], Counter]
Backoff = Callable[[str], str] | None


def fold(doc_id: str = "doc_id") -> Column:
    """0 to 4, from the CRC-32 of the id as text; fold 0 is never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)).cast("int")


def counted(text: str | None, vocabulary: dict[str, int], features: Features, backoff: Backoff) -> dict[int, int]:
    """How often each vocabulary entry stands in a text; other features count as their ``backoff``, where that is an entry."""
    out: Counter = Counter()
    for feature, n in features(text or "").items():
        i = vocabulary.get(feature)
        if i is None and backoff is not None:
            i = vocabulary.get(backoff(feature))
        if i is not None:
            out[i] += n
    return out


@dataclass
class Sample:
    """Labels and word counts: row ``rows[k]`` holds vocabulary entry ``words[k]`` ``counts[k]`` times."""
    label: np.ndarray
    fold: np.ndarray
    vocabulary: dict[str, int]
    rows: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def draw(docs: DataFrame, labels: DataFrame, label: str, rows: int, entries: int, features: Features,
         backoff: Backoff = None, min_docs: int = 10, wanted: Callable | None = None) -> Sample:
    """At most ``rows`` labelled rows outside fold 0, spread by a hash of their id.

    The vocabulary has at most ``entries`` features, those in most texts of the sample,
    and none in fewer than ``min_docs`` of them.  ``wanted`` may choose among them: it gets how many
    texts hold each feature, how many of these have label 1, and both numbers for all texts.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold() != 0))
              .groupBy(F.col("doc_id").alias("id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    # The chosen labels are at most ``rows`` small rows.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))

    def holders(batches):
        total, marked = Counter(), Counter()
        for batch in batches:
            for text, positive in zip(batch["text"], batch["label"].to_pylist()):
                own = set(features(text.as_py() or ""))
                own |= set(map(backoff, own)) if backoff else set()
                own.add("")  # stands for all texts
                total.update(own)
                if positive:
                    marked.update(own)
        for part in (list(total.items())[i:i + 50_000] for i in range(0, len(total), 50_000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in part], pa.string()), pa.array([n for _, n in part], pa.int64()),
                 pa.array([marked[t] for t, _ in part], pa.int64())], ["token", "n", "marked"])
    common = (texts.select("text", "label").mapInArrow(holders, "token string, n long, marked long").groupBy("token")
              .agg(F.sum("n").alias("n"), F.sum("marked").alias("marked"))
              .filter((F.col("n") >= min_docs) | (F.col("token") == ""))
              .orderBy(F.desc("n"), "token").limit(entries + 1).collect())
    if wanted is not None and common:
        n, marked = (np.array([r[i] for r in common]) for i in (1, 2))
        common = [r for r, keep in zip(common, wanted(n, marked, n[0], marked[0])) if keep]
    vocabulary = {t: i for i, t in enumerate(r.token for r in common if r.token)}

    def counts(batches):
        for batch in batches:
            found = [counted(t.as_py(), vocabulary, features, backoff) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], batch["fold"], pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))], ["label", "fold", "words", "counts"])
    got = (texts.select("label", fold().alias("fold"), "text")
           .mapInArrow(counts, "label int, fold int, words array<int>, counts array<int>").toPandas())
    # Empty lists arrive as arrays of floats.
    flat = lambda c: np.concatenate([np.zeros(0, np.int32), *got.pop(c)]).astype(np.int32)
    sizes = got["words"].map(len).to_numpy(np.int64)
    return Sample(got["label"].to_numpy(np.int64), got["fold"].to_numpy(np.int64), vocabulary,
                  np.repeat(np.arange(len(got), dtype=np.int32), sizes), flat("words"), flat("counts"))
