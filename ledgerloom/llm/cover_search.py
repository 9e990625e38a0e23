"""Exact search for the greatest inner products, by two cover trees.

Queries and data are both indexed.  The covering radii of a query node and a data
node bound every inner product between their vectors, so a pair of nodes is left
out when that bound is below the worst k-th score of the query node.  The top of
the trees deals the vectors out to tasks; each task grows the rest for its part.

Defined results: vectors that are null or hold null or non-finite components take
no part; shorter vectors count as filled up with zeros; equal scores go to the
smaller id; rows that repeat an id are candidates each; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize

SCALE = 64
TOP = 20
LEAF = 256
FAN = 8
SAMPLE = 1024            # vectors that shape the top of the trees
CELLS = 64
PART_ROWS = 1 << 14      # data vectors of a task
PART_QUERIES = 1 << 11   # queries of a task
PAIRS = "query_id long, vec_id long, score long"


def spread_centres(x: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` rows of ``x``, each the farthest from those before it."""
    chosen, near = [0], np.linalg.norm(x - x[0], axis=1)
    while len(chosen) < n and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, np.linalg.norm(x - x[chosen[-1]], axis=1))
    return x[chosen]


def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row, and the distance to it."""
    gap = np.stack([np.linalg.norm(x - c, axis=1) for c in centres], axis=1)
    cell = gap.argmin(axis=1)
    return cell, gap[np.arange(len(x)), cell]


def highest(centre: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Bounds, from the radii, on how far inner products lie from those of the centres."""
    slack = radius * np.linalg.norm(centres, axis=1) + radii * np.linalg.norm(centre) + radius * radii
    return slack * (1 + 1e-9) + 1e-6


def kth_floor(least: np.ndarray, counts: np.ndarray, k: int) -> float:
    """A score that at least ``k`` of the vectors reach whose nodes have these least scores."""
    order = np.argsort(-least)
    at = np.searchsorted(np.cumsum(counts[order]), k)
    return least[order[at]] if at < len(order) else -np.inf


class CoverTree:
    """Each node covers its rows by a centre and a radius; its children's centres lie far apart."""

    def __init__(self, x: np.ndarray):
        self.x, self.centre, self.radius, self.rows, self.children = x, [], [], [], []
        todo = [(np.arange(len(x)), None)]
        while todo:
            rows, parent = todo.pop()
            node = len(self.rows)
            gap = np.linalg.norm(x[rows] - x[rows[0]], axis=1)
            self.centre.append(x[rows[0]])
            self.radius.append(gap.max())
            self.rows.append(rows)
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            if len(rows) > LEAF and gap.max() > 0:
                cell, _ = nearest(x[rows], spread_centres(x[rows], FAN))
                todo += [(rows[cell == c], node) for c in np.unique(cell)]
        self.centre, self.radius = np.array(self.centre), np.array(self.radius)
        self.count = np.array([len(r) for r in self.rows])


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows of ``data`` for each query, its own id left out."""
    own, other = CoverTree(queries), CoverTree(data)
    found, todo = [], [(0, np.array([0]))]
    while todo:
        q, front = todo.pop()
        front = np.array([c for n in front for c in (other.children[n] or [n])])
        middle = other.centre[front] @ own.centre[q]
        slack = highest(own.centre[q], own.radius[q], other.centre[front], other.radius[front])
        # One more than k, as a query's own row may be among them.
        front = front[middle + slack >= kth_floor(middle - slack, other.count[front], k + 1)]
        if own.children[q]:
            todo += [(c, front) for c in own.children[q]]
        else:
            found.append(_scan(own, q, other, front, query_ids, ids, k))
    return pd.concat(found)


def _scan(own: CoverTree, q: int, other: CoverTree, front: np.ndarray, query_ids, ids, k: int) -> pd.DataFrame:
    """The best rows for the queries of leaf ``q``, from the most promising data nodes down."""
    rows = own.rows[q]
    x, worst = own.x[rows], np.full(len(rows), -np.inf)
    best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    heap: list[tuple[float, int]] = []

    def push(nodes):
        nodes = np.asarray(nodes)
        top = other.centre[nodes] @ own.centre[q] + highest(own.centre[q], own.radius[q], other.centre[nodes],
                                                            other.radius[nodes])
        for bound, n in zip(top, nodes):
            heapq.heappush(heap, (-bound, int(n)))
    push(front)
    while heap and -heap[0][0] >= worst.min():
        _, node = heapq.heappop(heap)
        if other.children[node]:
            push(other.children[node])
            continue
        for part in np.array_split(other.rows[node], -(-len(other.rows[node]) // 4096)):
            score = x @ other.x[part].T
            at, to = np.nonzero((score >= worst[:, None]) & (query_ids[rows][:, None] != ids[part]))
            best = tuple(map(np.concatenate, zip(best, (at, score[at, to], ids[part][to]))))
            order = np.lexsort((best[2], -best[1], best[0]))
            best = tuple(b[order] for b in best)
            start = np.searchsorted(best[0], np.arange(len(rows)))
            rank = np.arange(len(order)) - start[best[0]]
            last = rank == k - 1
            worst[best[0][last]] = best[1][last]
            best = tuple(b[rank < k] for b in best)
    return pd.DataFrame({"query_id": query_ids[rows][best[0]], "vec_id": best[2], "score": best[1].astype(np.int64)})


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _dealt(rows: DataFrame, centres: np.ndarray, per_part: int) -> tuple[DataFrame, list]:
    """``rows`` with the nearest centre as their cell, and (cell, count, radius) of each cell.

    Cells with more than ``per_part`` rows are dealt out to several parts.
    """
    def run(batches):
        for pdf in batches:
            cell, gap = nearest(_matrix(pdf["v"], centres.shape[1]), centres)
            yield pdf.assign(cell=cell.astype(np.int32), gap=gap)
    celled = materialize(rows.mapInPandas(run, "vec_id long, v array<double>, cell int, gap double"))
    cells = celled.groupBy("cell").agg(F.count("*").alias("n"), F.max("gap").alias("radius")).orderBy("cell").collect()
    parts = F.element_at(F.create_map(*[F.lit(x) for c in cells for x in (c.cell, -(-c.n // per_part))]), F.col("cell"))
    return celled.select("vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("part")), cells


def greatest_products(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows for each row that ``is_query`` holds for.

    ``vectors`` has vec_id and v, an array of whole numbers as doubles.
    """
    count, queries, width = vectors.agg(F.count("*"), F.count(F.when(is_query, 1)), F.max(F.size("v"))).first()
    if not queries:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                              F.lit(0).cast("long").alias("score")).limit(0)
    sample = _matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()["v"], max(width, 1))
    centres = lambda rows, per_part: spread_centres(sample, min(CELLS, -(-rows // per_part)))
    data_centres, query_centres = centres(count, PART_ROWS), centres(queries, PART_QUERIES)
    data, data_cells = _dealt(vectors, data_centres, PART_ROWS)
    asked, query_cells = _dealt(vectors.filter(is_query), query_centres, PART_QUERIES)
    # Of the at most CELLS x CELLS pairs of cells, those that may hold one of the k best.
    at, n, radius = (np.array([c[i] for c in data_cells]) for i in range(3))
    pairs = []
    for c in query_cells:
        middle = data_centres[at] @ query_centres[c.cell]
        slack = highest(query_centres[c.cell], c.radius, data_centres[at], radius)
        keep = middle + slack >= kth_floor(middle - slack, n, k + 1)
        pairs += [(int(c.cell), q, int(d), p) for q in range(-(-c.n // PART_QUERIES))
                  for d, m in zip(at[keep], n[keep]) for p in range(-(-int(m) // PART_ROWS))]
    tasks = vectors.sparkSession.createDataFrame(pairs, "q_cell int, q_part int, cell int, part int")
    key = ["q_cell", "q_part", "cell", "part"]
    mine = asked.withColumnsRenamed({"cell": "q_cell", "part": "q_part"}).join(tasks, ["q_cell", "q_part"])
    theirs = data.join(tasks, ["cell", "part"])
    width = sample.shape[1]

    def run(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(d):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return search(q["vec_id"].to_numpy(), _matrix(q["v"], width), d["vec_id"].to_numpy(), _matrix(d["v"], width), k)
    mine, theirs = (rows.repartition(len(pairs), *key).groupBy(*key) for rows in (mine, theirs))
    found = mine.cogroup(theirs).applyInPandas(run, PAIRS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products for each embedding whose id is divisible by 20."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = rows.filter(F.col("embedding").isNotNull() & whole).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v"))
    return greatest_products(vectors, F.col("vec_id") % 20 == 0)
