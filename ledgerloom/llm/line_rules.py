"""Quality rules, with lines removed that many documents of a host share.

Lines are compared by the hash of their normalised text.  A line is boilerplate
where enough different documents of its host carry it.  Exact copies count as one
document, so the copies of one page do not make its own text boilerplate.  A
document that loses most of its words is rejected.

Defined results: a null text counts as empty and fails; a null host is a host of
its own; repeated rows count once and get equal results, with or without an id; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize

MIN_WORDS = 50
HOST_DOCUMENTS = 20      # a line in more different documents of a host is boilerplate
LEFT_SHARE = 0.3         # a document must keep this share of its words

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_DIGITS = bytes.maketrans(b"123456789", b"000000000")
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "lines array<struct<line:long,words:int>>")


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a run of ``size`` words that the text holds more than once."""
    runs = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    again = np.fromiter((counts[r] > 1 for r in runs), bool, len(runs))
    inside = np.zeros(len(words), bool)
    for i in range(size):
        inside[i:len(runs) + i] |= again
    return int(inside.sum())


def line_key(line: bytes) -> int:
    """Hash of a line without regard to case, spacing and digits, as a signed number."""
    return xxhash.xxh64_intdigest(b" ".join(line.lower().translate(_DIGITS).split())) - (1 << 63)


def measure(text: str | None) -> tuple:
    """The values of ``MEASURES`` for one text."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    lines = [(line, len(line.split())) for line in data.split(b"\n")]
    lines = [x for x in lines if x[1]]
    counts: Counter = Counter()
    for line, n in lines:
        counts[line_key(line)] += n
    chars = len(text or "") - (len(data) - len(data.translate(None, _SPACES)))
    return (len(words), chars, len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len({line for line, _ in lines}), repeated_words(words),
            [{"line": k, "words": n} for k, n in counts.items()])


def measures(text: Column) -> Column:
    """`measure` of each text, as a struct."""
    @F.pandas_udf(MEASURES)
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts],
                            columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"])
    return run(text)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def host_name(host: str) -> Column:
    return F.coalesce(F.col(host).cast("string"), F.lit(""))


def boilerplate(measured: DataFrame) -> DataFrame:
    """(host, line) of lines that too many different documents of a host carry."""
    # Counted in two steps, so that a line on every page of a host is summed before it moves.
    carriers = measured.select("host", "text_hash", F.explode("lines.line").alias("line")).distinct()
    return (carriers.groupBy("host", "line").agg(F.count("*").alias("different"))
            .filter(F.col("different") > HOST_DOCUMENTS).select("host", "line"))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """(doc_id, host, text_hash, the measures, base_failed, dropped, kept) of every row.

    dropped lists the boilerplate lines' hashes.
    """
    measured = materialize(docs.select("doc_id", host_name(host).alias("host"), text_hash().alias("text_hash"),
                                       measures(F.col("text")).alias("m"))
                           .select(F.monotonically_increasing_id().alias("row"), "doc_id", "host", "text_hash", "m.*"))
    # Written first, so that the join may split a line that very many documents carry.
    shared = materialize(boilerplate(measured))
    cut = (measured.select("row", "host", F.explode("lines").alias("l"))
           .select("row", "host", "l.line", "l.words").join(shared, ["host", "line"])
           .groupBy("row").agg(F.sum("words").alias("lost"), F.collect_set("line").alias("dropped")))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return (measured.drop("lines").join(cut, "row", "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (left >= LEFT_SHARE * F.col("n_words")))
            .drop("row", "lost"))


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines whose keys are in ``dropped``."""
    def clean(text, gone):
        if text is None or gone is None or not len(gone):
            return text
        gone = set(gone)
        lines = text.encode("utf-8", "replace").split(b"\n")
        return b"\n".join(x for x in lines if not x.split() or line_key(x) not in gone).decode()

    @F.pandas_udf("string")
    def run(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series(list(map(clean, texts, dropped)), dtype=object)
    return run(text, dropped)


def apply_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, without their boilerplate lines."""
    kept = (judge(docs, host).filter("kept")
            .groupBy(F.col("doc_id").alias("kept_id"), F.col("host").alias("kept_host"), F.col("text_hash").alias("kept_text"))
            .agg(F.first("dropped").alias("dropped")))
    # An id may be missing, or stand for several texts.
    same = (docs.doc_id.eqNullSafe(kept.kept_id) & (host_name(host) == kept.kept_host) & (text_hash() == kept.kept_text))
    text = without_lines(docs.text, kept.dropped)
    return (docs.join(kept.hint("shuffle_hash"), same).select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measures and whether the rules keep it."""
    return judge(spark.read.parquet(f"{root}/documents.parquet")).drop("host", "text_hash", "dropped")
