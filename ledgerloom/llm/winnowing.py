"""Benchmark passages in training texts, found by winnowed fingerprints.

A text's fingerprints are the hashes of its runs of ``GRAM`` words that are the
smallest of some ``GAP`` neighbouring ones.  Two texts that share a passage of
``GRAM + GAP - 1`` = ``SPAN`` words share one such choice, so joining the
fingerprints misses no passage.  Each hit is then extended: the passages of
``SPAN`` words around it are compared word for word with the benchmark's.  An item
shorter than ``SPAN`` words is one passage, looked up by the hash of its whole length.
All steps are built-in expressions and joins.

Defined results: a null text has no words, and an item without words is never found;
items that repeat an id count as one; a missing item id counts as an empty one;
repeated documents each get a row; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize

SPAN = 10                # words of a passage
GRAM = 5                 # words hashed together
GAP = SPAN - GRAM + 1    # neighbouring runs of which the smallest hash is kept
#: What stands between words: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.get(F.transform(F.array(value), body), 0)


def words(text: Column) -> Column:
    """The words of a text, with A-Z as a-z."""
    text = F.coalesce(text, F.lit(""))
    # ASCII texts take the quick way.
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, BETWEEN), "")


def grams(word_list: Column, size: int) -> Column:
    """The hash of each run of ``size`` words, by place."""
    def runs(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - (size - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, size)]))
    return let(F.transform(word_list, lambda w: F.xxhash64(w)), runs)


def fingerprints(word_list: Column, short: list[int]) -> Column:
    """The smallest hash of every ``GAP`` neighbouring runs, and all hashes of runs as long as ``short`` items."""
    def smallest(g: Column) -> Column:
        return F.transform(F.slice(g, 1, F.greatest(F.size(g) - (GAP - 1), F.lit(0))),
                           lambda x, i: F.least(x, *[F.get(g, i + j) for j in range(1, GAP)]))
    return F.array_distinct(F.concat(let(grams(word_list, GRAM), smallest), *[grams(word_list, n) for n in short]))


def passages(word_list: Column, starts: Column, size: int) -> Column:
    """(start, size, passage) of the runs of ``size`` words at ``starts``."""
    return F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.lit(size).alias("size"), F.array_join(F.slice(word_list, s + 1, size), " ").alias("passage")))


def _starts(word_list: Column, size: int) -> Column:
    last = F.size(word_list) - size
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def _extended(word_list: Column, hits: Column, short: list[int]) -> Column:
    """The passages around the places whose hash is in ``hits``."""
    def around(gram: int, gap: int) -> Column:
        def near(g: Column) -> Column:
            places = F.filter(F.transform(g, lambda h, i: F.when(F.array_contains(hits, h), i)), lambda i: i.isNotNull())
            last = F.size(g) - gap
            starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(i - (gap - 1), i))))
            return passages(word_list, F.filter(starts, lambda s: (s >= 0) & (s <= last)), gram + gap - 1)
        return let(grams(word_list, gram), near)
    return F.concat(around(GRAM, GAP), *[around(n, 1) for n in short])


def benchmark_passages(items: DataFrame) -> DataFrame:
    """(item, size, passage): every passage of every item once."""
    listed = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("words"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.size("words").alias("size"), F.array_join("words", " ").alias("passage")))
    found = F.when(F.size("words") < SPAN, whole).otherwise(passages(F.col("words"), _starts(F.col("words"), SPAN), SPAN))
    return (listed.filter(F.size("words") > 0).select("item", F.explode(found).alias("p"))
            .select("item", "p.size", "p.passage").distinct())


def covered(spans: Column) -> Column:
    """How many places lie in any of the (start, size) spans."""
    def step(done: Column, s: Column) -> Column:
        end = s["start"] + s["size"]
        return F.struct((done["n"] + F.greatest(end - F.greatest(s["start"], done["end"]), F.lit(0))).alias("n"),
                        F.greatest(done["end"], end).alias("end"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda done: done["n"])


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of every document.

    n_hit counts the words in passages that the benchmark holds; items lists the ids of their items, sorted as text.
    """
    docs = docs.select("doc_id", "text")
    wanted = materialize(benchmark_passages(items))
    short = sorted(r["size"] for r in wanted.filter(F.col("size") < SPAN).select("size").distinct().collect())
    prints = materialize(wanted.select(F.explode(fingerprints(F.split("passage", " "), short)).alias("print")).distinct())

    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    read = let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), fingerprints(w, short).alias("prints")))
    marked = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_hash.alias("text_hash"), read.alias("r"))
    marked = marked.select("row", "doc_id", "text_hash", "r.*")
    row = ["row", "doc_id", "text_hash", "n_words"]
    seen = marked.select(*row, F.posexplode_outer("prints").alias("at", "print"))
    # Of each document only its first fingerprint moves on, and those that the benchmark has too.
    judged = materialize(seen.join(prints.withColumn("hit", F.col("print")), "print", "left")
                         .filter((F.coalesce("at", F.lit(0)) == 0) | F.col("hit").isNotNull())
                         .groupBy(*row).agg(F.collect_set("hit").alias("hits")))

    suspects = judged.filter(F.size("hits") > 0).groupBy(F.col("doc_id").alias("at_id"), F.col("text_hash").alias("at_hash")).agg(
        F.first("hits").alias("hits"))
    # Written first, so that Spark knows how few there are.
    suspects = materialize(suspects)
    texts = docs.join(suspects, docs.doc_id.eqNullSafe(suspects.at_id) & (text_hash == suspects.at_hash))
    around = let(words(F.col("text")), lambda w: _extended(w, F.col("hits"), short))
    found = (texts.select("at_id", "at_hash", F.explode(around).alias("p")).select("at_id", "at_hash", "p.*")
             .join(wanted, ["size", "passage"]).groupBy("at_id", "at_hash")
             .agg(F.collect_set(F.struct("start", "size")).alias("spans"), F.collect_set("item").alias("items"))
             .select("at_id", "at_hash", covered(F.col("spans")).cast("long").alias("n_hit"), F.array_sort("items").alias("items")))
    found = materialize(found)
    return (judged.join(found, judged.doc_id.eqNullSafe(found.at_id) & (judged.text_hash == found.at_hash), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in how many of its items."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
