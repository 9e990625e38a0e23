"""Training batches of documents of similar length.

A dynamic program over the histogram of all lengths finds the bucket limits
that need the least padding.  Inside a bucket every document is padded to the
bucket's limit, and batches take as many as fit the token budget.

Defined results: a null or empty text has no tokens and goes to the smallest
bucket; a document longer than the budget is a batch of its own; repeated rows
are packed each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize

BUCKETS = 24
BATCH_TOKENS = 1 << 17
#: Documents numbered together; each such part ends with one batch that may not be full.
PART_ROWS = 10_000
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Tokens of each text under a ``tiktoken`` rank file that the driver can open."""
    with open(vocabulary, "rb") as f:
        ranks = f.read()

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        encode = _encoding(ranks).encode_ordinary
        return pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")
    return tokens(text)


def rounded_up(n: Column) -> Column:
    """``n``, at least 1, rounded up to seven binary digits, so that few limits exist at any length."""
    n = F.greatest(n, F.lit(1))
    step = F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(F.length(F.bin(n)) - 7, F.lit(0)))
    return n + F.pmod(-n, step)


def best_limits(sizes: list[int], counts: list[int], buckets: int) -> list[int]:
    """Of the ascending ``sizes``, the bucket limits for which the padded total is least."""
    size, before = np.array(sizes, float), np.concatenate(([0.0], np.cumsum(counts)))
    best = np.where(np.arange(len(size) + 1) == 0, 0.0, np.inf)
    cuts = []
    for _ in range(min(buckets, len(size))):
        # Rows: the last size of a bucket; columns: how many sizes lie in earlier buckets.
        total = best[None, :-1] + size[:, None] * (before[1:, None] - before[None, :-1])
        total[np.triu_indices(len(size), 1)] = np.inf
        cuts.append(total.argmin(axis=1))
        best = np.concatenate(([0.0], total.min(axis=1)))
    limits, end = [], len(size)
    for cut in reversed(cuts):
        if end:
            limits.append(sizes[end - 1])
            end = int(cut[end - 1])
    return limits[::-1]


def pack(lengths: DataFrame, buckets: int = BUCKETS, budget: int = BATCH_TOKENS) -> DataFrame:
    """A batch for every row of ``lengths`` (doc_id, n_tokens, and any others to carry along).

    Adds bucket_tokens (the padded length), batch_id, and the place in the batch.
    """
    columns = lengths.columns
    sized = lengths.withColumn("size", rounded_up(F.col("n_tokens")))
    # At most 64 sizes for each doubling of length.
    rows = sorted(sized.groupBy("size").agg(F.count("*"), F.max("n_tokens")).collect())
    if not rows:
        return lengths.select("*", F.lit(1).cast("long").alias("bucket_tokens"), F.lit("").alias("batch_id"),
                              F.lit(0).alias("place"))
    sizes, counts, longest = map(list, zip(*rows))
    limits = best_limits(sizes, counts, buckets)
    table, start = [], 0
    for limit in limits:
        end = sizes.index(limit) + 1
        parts = -(-sum(counts[start:end]) // PART_ROWS)
        # Documents are padded to the longest one of their bucket.
        padded = max(1, longest[end - 1])
        table.append(F.struct(F.lit(limit).cast("long").alias("limit"), F.lit(padded).cast("long").alias("padded"),
                              F.lit(parts).alias("parts"), F.lit(max(1, budget // padded)).alias("rows")))
        start = end
    bucket = F.element_at(F.filter(F.array(*table), lambda b: b["limit"] >= F.col("size")), 1)
    dealt = sized.withColumn("bucket", bucket).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("bucket.parts")))
    order = Window.partitionBy("bucket.limit", "part").orderBy(F.xxhash64("doc_id"), "doc_id", "n_tokens")
    return (dealt.withColumn("row", F.row_number().over(order) - 1)
            .select(*columns, F.col("bucket.padded").alias("bucket_tokens"),
                    F.concat_ws("-", "bucket.padded", "part", F.floor(F.col("row") / F.col("bucket.rows"))).alias("batch_id"),
                    (F.col("row") % F.col("bucket.rows")).cast("int").alias("place")))


def pack_texts(docs: DataFrame, vocabulary: str | None = None, with_text: bool = False) -> DataFrame:
    """`pack` for texts, which the result holds on request; ``vocabulary`` defaults to a rank file in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(materialize(docs.select("doc_id", *["text"] * with_text, count_tokens(F.col("text"), vocabulary).alias("n_tokens"))))


def document_batches(spark: SparkSession, root: str) -> DataFrame:
    """The training batch of every document."""
    return pack_texts(spark.read.parquet(f"{root}/documents.parquet"))
