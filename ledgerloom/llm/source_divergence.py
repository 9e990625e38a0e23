"""How far the sources of a language differ in their use of words.

Every (language, source) group is a row of smoothed word probabilities, and two
groups differ by the sum of (p - q)^2 / (p + q) over all words of the language.  The
words are indexed by term: each has a list of the sources that use it.  A group's row
is worked out by Gustavson's scheme: its terms are scattered through this index into
one dense accumulator with a place for each other source, so no pair of list entries
is ever written out.  Words that one or both groups never use have a small
probability too.  They are not visited: their share follows from each group's
probability of an unused word and is put right afterwards.

The index is cut into blocks of terms, so that frequent languages spread over many
tasks; the blocks' accumulators are then added.  Probabilities are whole billionths,
and all sums are exact.

Defined results: null texts, languages and sources count as empty ones; a group
without words has the probabilities of unused words only; repeated documents count
each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize

MIN_DOCUMENTS = 10           # a language keeps the terms that so many of its documents hold
TOP_TERMS = 10
BLOCK_ENTRIES = 500_000      # entries of the index in a block, about
_SLICE_BYTES = 1 << 24       # text worked on at once; a longer document is worked on alone
_HELD_ROWS = 2_000_000       # counts that a task adds up before it passes them on
_GATHERED = 1 << 20          # entries visited at once

#: ASCII letters A-Z become a-z, bytes beyond ASCII stay, and all else parts terms.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)


def split_terms(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of all texts in order, and the text that each comes from."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    letters = _LETTERS[np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]]
    inside = np.concatenate(([False], letters != 32, [False]))
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A term that reaches the end of a text is not carried on in the next.
    cuts = offsets - offsets[0]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = ends[cuts] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    places = np.concatenate(([0], np.cumsum(end - start))).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(start), pa.py_buffer(places), pa.py_buffer(letters[letters != 32]))
    return terms.dictionary_encode(), np.searchsorted(offsets - offsets[0], start, "right") - 1


def _slices(batch: pa.RecordBatch):
    sizes = np.cumsum([0] + [len(t.as_buffer() or b"") for t in batch["text"]])
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + _SLICE_BYTES, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _count_slice(part: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, n, docs) of some documents; each group has a row without a term as well."""
    pairs = pa.StructArray.from_arrays([part["lang"], part["source"]], ["lang", "source"]).to_pylist()
    number: dict = {}
    group = np.array([number.setdefault((p["lang"], p["source"]), len(number)) for p in pairs], np.int64)
    terms, text = split_terms(part["text"])
    size = len(terms.dictionary) + 1
    term = terms.indices.to_numpy().astype(np.int64)
    # Once for each term of a text, and for the text itself under the last number.
    held, n = np.unique(np.concatenate((text * size + term, np.arange(len(part)) * size + size - 1)), return_counts=True)
    keys, at = np.unique(group[held // size] * size + held % size, return_inverse=True)
    langs, sources = (pa.array(names) for names in zip(*number))
    return pa.table([langs.take(pa.array(keys // size)), sources.take(pa.array(keys // size)),
                     terms.dictionary.take(pa.array(keys % size, mask=keys % size == size - 1)),
                     pa.array(np.bincount(at, n).astype(np.int64)), pa.array(np.bincount(at))],
                    ["lang", "source", "term", "n", "docs"])


def _count_terms(batches):
    """`_count_slice` of all documents of a task, added up as far as memory allows."""
    held: list = []

    def added():
        sums = pa.concat_tables(held).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
        return sums.rename_columns(["lang", "source", "term", "n", "docs"])
    for part in (s for batch in batches for s in _slices(batch)):
        held.append(_count_slice(part))
        if sum(map(len, held)) > _HELD_ROWS:
            held = [added()]
            if len(held[0]) > _HELD_ROWS // 2:
                yield from held.pop().to_batches(50_000)
    if held:
        yield from added().to_batches(50_000)


def probability(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), in steps that stay within 64 bits."""
    rest, whole = np.asarray(count, np.int64) + 2, total + 2 * terms
    p = np.zeros(np.broadcast(rest, whole).shape, np.int64)
    whole = np.maximum(whole, 1)    # without terms there is nothing to divide
    for _ in range(3):
        p, rest = 1000 * p + 1000 * rest // whole, 1000 * rest % whole
    return p + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class TermBlock:
    """Some terms of a language, each with the groups that use it; all groups of the language are numbered."""

    def __init__(self, total: np.ndarray, terms: int, start: np.ndarray, group: np.ndarray, count: np.ndarray):
        self.start, self.group, self.count = start, group, count
        self.p = probability(count, total[group], terms)
        self.unused = probability(np.zeros(len(total), np.int64), total, terms)
        self.term = np.repeat(np.arange(len(start) - 1), np.diff(start))
        self.by_group = np.argsort(group, kind="stable")
        self.first = np.searchsorted(group[self.by_group], np.arange(len(total) + 1))

    def row(self, g: int) -> np.ndarray:
        """What the terms of group ``g`` add to its difference from each group, against terms that neither uses.

        Terms that both use are counted in the row of the group with the smaller number.
        """
        own = self.by_group[self.first[g]:self.first[g + 1]]
        # Many terms share a probability.
        values, times = np.unique(self.p[own], return_counts=True)
        none = difference(self.unused[g], self.unused)
        total = -len(own) * none
        for i in range(0, len(values), max(1, _GATHERED // len(total))):
            part = slice(i, i + max(1, _GATHERED // len(total)))
            total += (difference(values[part, None], self.unused) * times[part, None]).sum(axis=0)
        sizes = np.diff(self.start)[self.term[own]]
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(_GATHERED, sizes.sum() + _GATHERED, _GATHERED), "right")
        for part in np.split(np.arange(len(own)), np.unique(cuts)):
            n = sizes[part]
            at = np.arange(n.sum()) + np.repeat(self.start[self.term[own[part]]] - np.concatenate(([0], np.cumsum(n)[:-1])), n) \
                if len(part) else part
            p = np.repeat(self.p[own[part]], n)
            later = self.group[at] > g
            at, p = at[later], p[later]
            peer, q = self.group[at], self.p[at]
            both = difference(p, q) - difference(p, self.unused[peer]) - difference(self.unused[g], q) + none[peer]
            np.add.at(total, peer, both)
        return total


def _audit_block(keys, index: pa.Table, groups: pa.Table) -> pa.Table:
    """(lang, source, part, item, value): parts of the groups' differences, and the terms that each group favours."""
    lang, block = (k.as_py() for k in keys)
    groups = groups.sort_by("source").combine_chunks()
    names, total = groups["source"].combine_chunks(), groups["total"].to_numpy()
    terms = groups["terms"][0].as_py()
    index = index.combine_chunks()
    lists = index["entries"].combine_chunks()
    if not len(index):
        start, group, count = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    else:
        lengths = lists.value_lengths().to_numpy().astype(np.int64)
        start = np.concatenate(([0], np.cumsum(lengths)))
        number = {name: i for i, name in enumerate(names.to_pylist())}
        group = np.array([number[s] for s in lists.flatten().field("source").to_pylist()], np.int64)
        count = lists.flatten().field("n").to_numpy()
    part = TermBlock(total, terms, start, group, count)
    out = []

    def add(kind: str, source: pa.Array, item: pa.Array, value: np.ndarray) -> None:
        n = len(value)
        out.append(pa.table({"lang": pa.array([lang] * n, pa.string()), "source": source.cast(pa.string()),
                             "part": pa.array([kind] * n, pa.string()), "item": item.cast(pa.string()),
                             "value": pa.array(value, pa.int64())}))
    for g in range(len(total)):
        row = part.row(g)
        if block == 0:
            # All terms as if no group used them, once for each pair.
            row[g + 1:] += terms * difference(part.unused[g], part.unused[g + 1:])
        peers = np.flatnonzero(row)
        peers = peers[peers != g] if block else np.delete(np.arange(len(total)), g)
        low, high = np.minimum(peers, g), np.maximum(peers, g)
        add("pair", names.take(pa.array(low)), names.take(pa.array(high)), row[peers])
    if len(index):
        everywhere = probability(np.add.reduceat(count, start[:-1]), total.sum(), terms)[part.term]
        value = np.where(part.p > everywhere, difference(part.p, everywhere), -1)
        text = index["term"].combine_chunks()
        rank = np.empty(len(text), np.int64)
        rank[np.argsort(np.array([t.encode() for t in text.to_pylist()], object), kind="stable")] = np.arange(len(text))
        order = np.lexsort((rank[part.term], -value, group))
        place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
        best = order[(place < TOP_TERMS) & (value[order] >= 0)]
        add("term", names.take(pa.array(group[best])), text.take(pa.array(part.term[best])), value[best])
    return pa.concat_tables(out)


def divergence(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources of the language by how far they differ, and part
    ``term`` the terms that the source uses more than the language as a whole.
    """
    def text(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)
    # Tasks pass on each term once for each source, so frequent terms have no more rows than others.
    counts = (docs.select(text("lang"), text("source"), F.coalesce("text", F.lit("")).alias("text"))
              .mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
              .repartition("lang", "term")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    # A term's list has an entry for each source, at most.
    lists = materialize(counts.groupBy("lang", "term")
                        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("entries"))
                        .filter(F.col("term").isNull() | (F.col("docs") >= MIN_DOCUMENTS)).drop("docs"))
    index = lists.filter("term is not null")
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(F.size("entries")).alias("entries"))
    used = index.select("lang", F.explode("entries").alias("e")).groupBy("lang", "e.source").agg(F.sum("e.n").alias("total"))
    none = F.lit(0).cast("long")
    groups = materialize(lists.filter("term is null").select("lang", F.explode("entries.source").alias("source")).join(used, ["lang", "source"], "left")
                         .join(langs, "lang", "left")
                         .select("lang", "source", F.coalesce("total", none).alias("total"), F.coalesce("terms", none).alias("terms"),
                                 (F.floor(F.coalesce("entries", none) / BLOCK_ENTRIES) + 1).cast("int").alias("blocks")))
    blocks = groups.select("lang", "blocks").distinct()
    dealt = index.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")).drop("blocks")
    spread = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    parts = (dealt.groupBy("lang", "block").cogroup(spread.groupBy("lang", "block"))
             .applyInArrow(_audit_block, "lang string, source string, part string, item string, value long"))
    added = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    # A pair stands once so far; each of its sources gets a row.
    ways = F.when(F.col("part") == "pair", F.array(F.struct("source", "item"), F.struct(
        F.col("item").alias("source"), F.col("source").alias("item")))).otherwise(F.array(F.struct("source", "item")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (added.select("lang", "part", "value", F.explode(ways).alias("w")).select("lang", "w.source", "part", "w.item", "value")
            .withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of the documents differ, and by which terms."""
    return divergence(spark.read.parquet(f"{root}/documents.parquet"))
