"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A vantage-point tree over a bounded sample of fingerprints cuts the 64-bit
Hamming space into shards.  Two fingerprints at most two bits apart share a
neighbour within one bit of each.  So every fingerprint goes to the shard of
each point within one bit: the triangle bound prunes all branches that hold
none, and any linked pair meets in the shard of a shared neighbour.  Shards that
turn out large are divided by vantage points of their own.  Shards
link their members exactly, and the links of all shards are joined into
connected components.

Defined results: texts that are null, empty or blank have fingerprint zero and
link like any other; rows that repeat an id link by their own texts; rows without
an id get no component; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import smallest_reachable
from ledgerloom.session import materialize

MAX_BITS = 2
SAMPLE = 8192            # fingerprints that shape the tree
SHARD = 4096             # fingerprints aimed at in a shard
MAX_SHARD = 1 << 16      # larger shards are divided further
VANTAGE_TRIES = 8        # vantage points tried to divide a shard
LEAST_GAIN = 0.9         # a division must leave no part with a larger share of the shard
_CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; letters A-Z count as a-z."""
    w = (text or "").encode("utf-8", "replace").lower().split()
    if not w:
        return 0
    grams = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), grams), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fp) of every row; fp holds the 64 bits as a signed number."""
    def run(batches):
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(fps.view(np.int64))],
                                             ["doc_id", "text_hash", "fp"])
    return (docs.select(F.col("doc_id").cast("long"), text_hash().alias("text_hash"), "text")
            .mapInArrow(run, "doc_id long, text_hash long, fp long"))


class VantageTree:
    """Inner nodes hold a vantage point and a distance; points up to that distance lie on the left."""

    def __init__(self, sample: np.ndarray, leaf: float, seed: int = 7):
        self.vantage, self.cut, self.child = [], [], []
        self.leaves = 0
        self._rng = np.random.default_rng(seed)
        self.root = self._grow(sample, leaf)

    def _grow(self, points: np.ndarray, leaf: float) -> int:
        """The node's number; leaves are numbered -1, -2, ..."""
        best = None
        if len(points) > leaf:
            for v in self._rng.choice(points, min(16, len(points)), replace=False):
                upto = np.cumsum(np.bincount(np.bitwise_count(points ^ v), minlength=66))
                # A cut at c sends c + 1 to the left as well, and c to the right as well.
                left, right = upto[1:], len(points) - np.concatenate(([0], upto[:-2]))
                worst = np.maximum(left, right)
                c = int(np.argmin(worst))
                if best is None or worst[c] < best[0]:
                    best = worst[c], v, c
        if best is None or best[0] > LEAST_GAIN * len(points):
            self.leaves += 1
            return -self.leaves
        _, v, c = best
        node = len(self.cut)
        self.vantage.append(v)
        self.cut.append(c)
        self.child.append(None)
        d = np.bitwise_count(points ^ v)
        self.child[node] = (self._grow(points[d <= c], leaf), self._grow(points[d > c], leaf))
        return node

    def shards(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of point, shard) for each shard that may hold a point within one bit."""
        found, open_ = [], [(self.root, np.arange(len(points)))]
        while open_:
            node, at = open_.pop()
            if node < 0:
                found.append((at, np.full(len(at), -node)))
            elif len(at):
                d = np.bitwise_count(points[at] ^ self.vantage[node]).astype(int)
                left, right = self.child[node]
                open_ += [(left, at[d - 1 <= self.cut[node]]), (right, at[d + 1 > self.cut[node]])]
        return tuple(map(np.concatenate, zip(*found)))


def link_groups(points: np.ndarray, bits: int = MAX_BITS) -> np.ndarray:
    """For each point the number of its group: points joined by steps of at most ``bits`` bits."""
    group = np.empty(len(points), np.int64)
    rest, n = np.arange(len(points)), 0
    while len(rest):
        front, rest = rest[:1], rest[1:]
        group[front] = n
        while len(front) and len(rest):
            block = max(1, (1 << 21) // len(rest))
            near = (np.bitwise_count(points[front[:block], None] ^ points[rest]) <= bits).any(axis=0)
            group[rest[near]] = n
            front, rest = np.concatenate((front[block:], rest[near])), rest[~near]
        n += 1
    return group


def _link_shard(pdf: pd.DataFrame) -> pd.DataFrame:
    group = link_groups(pdf["fp"].to_numpy().view(np.uint64))
    low = pdf["node"].groupby(group).transform("min")
    links = pd.DataFrame({"u": pdf["node"], "v": low})
    return links[links.u != links.v]


def _cuts(dense: DataFrame) -> DataFrame:
    """(shard, vantage, cut, share) of every shard: the best vantage point and distance to divide it at.

    ``share`` is what the larger part keeps of the shard's fingerprints.
    """
    tries = F.array(*[F.min_by("fp", F.xxhash64("fp", F.lit(i))) for i in range(VANTAGE_TRIES)])
    tried = materialize(dense.groupBy("shard").agg(tries.alias("tries"), F.count("*").alias("n")))
    shells = (dense.join(tried, "shard").select("shard", "n", "fp", F.explode("tries").alias("vantage"))
              .groupBy("shard", "n", "vantage", F.bit_count(F.col("fp").bitwiseXOR(F.col("vantage"))).alias("cut"))
              .agg(F.count("*").alias("held")))
    # As in `VantageTree`, fingerprints at the cut and one bit beyond it go both ways.
    by_cut = Window.partitionBy("shard", "vantage").orderBy("cut")
    left = F.sum("held").over(by_cut.rangeBetween(Window.unboundedPreceding, 1))
    right = F.sum("held").over(by_cut.rangeBetween(0, Window.unboundedFollowing))
    cuts = shells.select("shard", "vantage", "cut", (F.greatest(left, right) / F.col("n")).alias("share"))
    return materialize(cuts.groupBy("shard").agg(F.min(F.struct("share", "vantage", "cut")).alias("best"))
                       .select("shard", "best.*"))


def _divide(shards: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Grow the tree inside shards of over `MAX_SHARD` fingerprints, one level of all of them at a time.

    Shards are numbered as in a heap, with 2n and 2n + 1 below n.  The second table has the shards that no vantage point
    divides, if any: very many fingerprints within a few bits of each other.
    """
    small, whole = [], []
    while True:
        sizes = materialize(shards.groupBy("shard").count().filter(F.col("count") > MAX_SHARD))
        if sizes.isEmpty():
            break
        small.append(shards.join(sizes, "shard", "left_anti"))
        dense = shards.join(sizes, "shard", "left_semi")
        cuts = _cuts(dense)
        stuck = F.col("share") > LEAST_GAIN
        if not cuts.filter(stuck).isEmpty():
            whole.append(dense.join(cuts.filter(stuck), "shard", "left_semi"))
        away = F.bit_count(F.col("fp").bitwiseXOR(F.col("vantage")))
        below = F.array_compact(F.array(F.when(away <= F.col("cut") + 1, 2 * F.col("shard")),
                                        F.when(away >= F.col("cut"), 2 * F.col("shard") + 1)))
        shards = materialize(dense.join(cuts.filter(~stuck), "shard").select("fp", "node", F.explode(below).alias("shard")))
    return reduce(DataFrame.unionByName, small, shards), reduce(DataFrame.unionByName, whole) if whole else None


def _links_by_neighbour(dense: DataFrame) -> DataFrame:
    """Links of shards that no vantage point divides.

    All fingerprints within one bit of a value are within two of each other, and there are
    at most 65, so a group by that value links them without comparing pairs.
    """
    near = F.transform(F.sequence(F.lit(0), F.lit(64)), lambda i: F.when(i == 64, F.col("fp")).otherwise(
        F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))))
    groups = (dense.select("node", "fp").distinct().select("node", F.explode(near).alias("near"))
              .groupBy("near").agg(F.collect_set("node").alias("nodes")).filter(F.size("nodes") > 1))
    return (groups.select(F.explode("nodes").alias("u"), F.array_min("nodes").alias("v"))
            .filter("u != v"))


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fp, root, component_id) of every row; fingerprints link at two or fewer differing bits.

    ``component_id`` is the smallest id that links lead to, the document's own included;
    ``root`` is the smallest fingerprint, which tells components apart where an id has several texts.
    """
    spark = docs.sparkSession
    marked = materialize(fingerprints(docs, words))
    # A fingerprint stands for all its copies.
    distinct = materialize(marked.filter("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("first_id"))
                           .withColumn("node", F.col("fp")))
    total = distinct.count()
    sample = distinct.select("fp").orderBy(F.xxhash64("fp")).limit(SAMPLE).toPandas()["fp"]
    points = sample.to_numpy(np.int64).view(np.uint64)
    tree = VantageTree(points, SHARD * len(points) / max(total, 1))

    def route(batches):
        for pdf in batches:
            at, shard = tree.shards(pdf["fp"].to_numpy().view(np.uint64))
            yield pdf.iloc[at].assign(shard=shard + tree.leaves - 1)
    shards, whole = _divide(materialize(distinct.select("fp", "node").mapInPandas(route, "fp long, node long, shard long")))
    # Shards are small but take time, so they keep partitions of their own.
    links = shards.repartition(tree.leaves, "shard").groupBy("shard").applyInPandas(_link_shard, "u long, v long")
    if whole is not None:
        links = links.union(_links_by_neighbour(whole))
    roots = smallest_reachable(spark, links)
    rooted = materialize(distinct.join(roots, distinct.node == roots.id, "left")
                         .select(F.col("fp").alias("of"), "first_id", F.coalesce("root", "node").alias("root")))
    # Written first, so that the join may split a component of very many fingerprints.
    lead = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    component = rooted.drop("first_id").join(lead, "root")
    return (marked.join(component, marked.fp == component.of, "left")
            .select("doc_id", "text_hash", "fp", "root", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of each component: that of the smallest id. Of texts without an id, only exact copies go.

    ``groups`` is the result of `near_duplicates` on the same rows.
    """
    first = (groups.filter("doc_id is not null").groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("k"))
             .select(F.col("k.doc_id").alias("first_id"), F.col("k.text_hash").alias("first_text")))
    # The row is kept whole in one column, so its own columns may have any names.
    rows = docs.select(F.struct("*").alias("row"), docs.doc_id.alias("row_id"), text_hash().alias("row_text"))
    return (rows.join(first.hint("shuffle_hash"), (rows.row_id == first.first_id) & (rows.row_text == first.first_text), "left")
            .filter(F.col("row_id").isNull() | F.col("first_id").isNotNull())
            .dropDuplicates(["row_id", "row_text"]).select("row.*"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near duplicates."""
    groups = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
