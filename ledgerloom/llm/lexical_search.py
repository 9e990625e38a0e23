"""Exact top documents for text queries, by the best position algorithm.

Documents are dealt to shards.  Within a shard every query word has a list of the
documents that hold it, by falling impact.  A search reads the lists of its words in
step.  Each document it meets is scored in full at once, and its places in all lists
count as seen.  A list's best position is where its unbroken run of seen places
ends: no unseen document can gain more from that word than the next place gives.
The search stops when the sum of these bounds is strictly below the k-th best score,
so ties are never lost.  The best of all shards are ranked together.

Queries go in blocks of a bounded number of words, and each block reads all documents.

Defined results: a null text has no words; queries without words find nothing, and a
missing query id is an id of its own; repeated documents are ranked each; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize

TOP = 10
BLOCK_WORDS = 500_000        # different words of all queries in a block
SHARD_ENTRIES = 1_000_000    # places in the lists of a shard, about
FIRST_STEP = 32              # places read from each list at first; later steps double

#: ASCII letters A-Z become a-z, digits and bytes beyond ASCII stay, and all else parts words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORDS).split()


def weight(documents: int, holders: int) -> int:
    """How much a word counts that ``holders`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class Shard:
    """Lists of documents by word: once by document, for look-ups, and once by falling impact."""

    def __init__(self, size: int, word: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        order = np.lexsort((doc, word))
        self.size, self.doc, self.impact = size, doc[order], impact[order]
        self.key = word[order] * size + self.doc
        self.listed = np.lexsort((self.doc, -self.impact, word[order]))
        self.place = np.empty(len(order), np.int64)
        self.place[self.listed] = np.arange(len(order))
        self.word = word[order]

    def search(self, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the ``k`` best; ``query`` says how often each word counts."""
        wanted = np.array(list(query), np.int64)
        times = np.array(list(query.values()), np.int64)
        start, end = np.searchsorted(self.word, wanted), np.searchsorted(self.word, wanted, "right")
        here = end > start
        wanted, times, start, end = wanted[here], times[here], start[here], end[here]
        seen = [np.zeros(n, bool) for n in end - start]
        best = np.zeros(len(seen), np.int64)
        met = np.zeros(self.size, bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, FIRST_STEP
        while True:
            read = [self.listed[a + depth:min(a + depth + step, b)] for a, b in zip(start, end)]
            fresh = np.unique(self.doc[np.concatenate(read)]) if read else docs[:0]
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            total = np.zeros(len(fresh), np.int64)
            bound = 0
            for i, word in enumerate(wanted):
                at = start[i] + np.searchsorted(self.doc[start[i]:end[i]], fresh)
                at[at == end[i]] = start[i]
                found = self.doc[at] == fresh
                total += np.where(found, self.impact[at] * times[i], 0)
                seen[i][self.place[at[found]] - start[i]] = True
                rest = seen[i][best[i]:]
                best[i] += len(rest) if rest.all() else int(rest.argmin())
                if best[i] < len(seen[i]):
                    bound += int(self.impact[self.listed[start[i] + best[i]]] * times[i])
            docs, scores = np.concatenate((docs, fresh)), np.concatenate((scores, total))
            top = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[top], scores[top]
            if bound == 0 or (len(docs) == k and scores[-1] > bound):
                return docs[scores > 0], scores[scores > 0]
            depth, step = depth + step, step * 2


def _count_words(vocabulary: dict[bytes, int]):
    """Of each document the number of its words, and how often it holds those of the vocabulary."""
    def run(batches):
        for batch in batches:
            n, found, times = [], [], []
            for text in batch["text"]:
                own = words(text.as_py())
                counts = Counter(own)
                known = counts.keys() & vocabulary.keys()
                n.append(len(own))
                found.append([vocabulary[w] for w in known])
                times.append([counts[w] for w in known])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n", "words", "times"])
    return run


def _search_block(docs: DataFrame, queries: list[tuple[str | None, dict[int, int]]], vocabulary: dict[bytes, int],
                  k: int) -> DataFrame:
    """(query, doc_id, score) of each shard's best documents."""
    counted = materialize(docs.select("doc_id", "text").mapInArrow(
        _count_words(vocabulary), "doc_id long, n long, words array<int>, times array<long>"))
    held = counted.filter(F.size("words") > 0)
    total = counted.agg(F.count_if(F.col("n") > 0).alias("N"), F.coalesce(F.sum("n"), F.lit(0)).alias("L"),
                        F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("entries")).first()
    # As many rows as the block has words, at most.
    holders = {r.word: r["count"] for r in held.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    weights = np.array([weight(total.N, holders.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    documents, length = total.N, total.L

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        held = table["words"].combine_chunks()
        sizes = held.value_lengths().to_numpy()
        word, times = (c.flatten().to_numpy().astype(np.int64) for c in (held, table["times"].combine_chunks()))
        # Long documents need more occurrences for the same impact.
        norm = 25 + (75 * table["n"].to_numpy() * documents) // length
        impact = weights[word] * ((1_000_000_000 * times) // (1000 * times + 8 * np.repeat(norm, sizes)))
        shard = Shard(len(table), word, np.repeat(np.arange(len(table)), sizes), impact)
        found = [shard.search(query, k) for _, query in queries]
        docs, scores = map(np.concatenate, zip(*found))
        query = np.repeat(np.arange(len(queries), dtype=np.int32), [len(d) for d, _ in found])
        return pa.table({"query": query, "doc_id": table["doc_id"].take(pa.array(docs)), "score": scores})
    shards = -(-total.entries // SHARD_ENTRIES) or 1
    dealt = held.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(shards)))
    found = (dealt.repartition(shards, "shard").groupBy("shard").applyInArrow(search, "query int, doc_id long, score long"))
    names = docs.sparkSession.createDataFrame([(i, q) for i, (q, _) in enumerate(queries)], "query int, item_id string")
    return found.join(names, "query").select("query", "item_id", "doc_id", "score")


def top_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best documents for the text of each row of ``items``; ids are text."""
    spark = docs.sparkSession
    listed = materialize(items.select(F.monotonically_increasing_id().alias("row"), F.col("item_id").cast("string"), "text"))
    letters = listed.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # A word and what parts it from the next take two bytes at least.
    blocks = -(-letters // (2 * BLOCK_WORDS)) or 1
    found = []
    for block in range(blocks):
        vocabulary: dict[bytes, int] = {}
        queries = []
        for item in listed.filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).orderBy("row").collect():
            counts = Counter(words(item.text))
            if counts:
                queries.append((item.item_id, {vocabulary.setdefault(w, len(vocabulary)): n for w, n in counts.items()}))
        if queries:
            found.append(_search_block(docs, queries, vocabulary, k).withColumn("block", F.lit(block)))
    if not found:
        return spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = top_documents(spark.read.parquet(f"{root}/documents.parquet"), items)
    return found.withColumn("item_id", F.col("item_id").cast(items.schema["item_id"].dataType))
