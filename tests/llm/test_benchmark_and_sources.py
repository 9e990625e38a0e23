"""Benchmark passages, ranked search and source divergence against plain Python. All texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import lexical_search, source_divergence, winnowing

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(pattern, text):
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(5)
    vocabulary = ["Étude", "naïve", "x9", "THE", "of", "日本"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=k)) for k in (9, 10, 11, 25, 40, 3, 1)]
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[4]), (20, texts[3]), (None, "an item without id but with enough words for one passage"),
                                                    (21, None), (22, " .,; ")]


@pytest.fixture(scope="module")
def rows(items):
    """Documents with whole and partial items, copies, ties, blanks and a very long text."""
    rng = random.Random(6)
    filler = [f"f{i}" for i in range(300)] + ["the", "OF", "w1", "w2"]
    texts = [None, "", " \n", "w1", "!?"]
    for i in range(150):
        words = rng.choices(filler, k=rng.randint(0, 80))
        if i % 3 == 0:
            passage = (rng.choice(items)[1] or "").upper().split()
            start = rng.randrange(len(passage) + 1)
            passage = passage[start:start + rng.randint(5, 14)]
            words[len(words) // 2:len(words) // 2] = passage * rng.choice((1, 1, 3))
        texts.append(rng.choice((" ", ", ", "\n")).join(words))
    texts += [texts[20]] * 4 + [("lorem w5 ipsum " * 20_000) + items[3][1]]
    return [(i, t, rng.choice(("en", "en", "de", None)), rng.choice(("a", "b", "ä", None))) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, rows, items):
    """Extra columns carry names that the operators use themselves."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    for name in ("row", "hits", "words", "n", "term", "block", "query", "at_id"):
        docs = docs.withColumn(name, F.lit("x"))
    return docs, spark.createDataFrame(items, "item_id long, text string").withColumn("item", F.lit(1)).withColumn("row", F.lit(1))


def test_every_benchmark_passage_is_found(tables, rows, items):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    passages = defaultdict(set)
    for item, text in items:
        words = tokens(pattern, text)
        size = min(len(words), 10)
        for i in range(len(words) - size + 1 if words else 0):
            passages[tuple(words[i:i + size])].add("" if item is None else str(item))
    want = {}
    for doc, text, *_ in rows:
        words, hit, found = tokens(pattern, text), set(), set()
        for size in set(map(len, passages)):
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in passages:
                    hit |= set(range(i, i + size))
                    found |= passages[tuple(words[i:i + size])]
        want[doc] = (len(words), len(hit), sorted(found))
    got = winnowing.contamination(*tables).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert sum(n > 0 for _, n, _ in want.values()) > 10


@pytest.mark.parametrize("entries", [300, 1_000_000])
def test_search_equals_scoring_every_document(tables, rows, items, entries, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_ENTRIES", entries)
    monkeypatch.setattr(lexical_search, "FIRST_STEP", 2)
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 500_000 if entries > 300 else 200)
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    docs = [(doc, Counter(tokens(pattern, text))) for doc, text, *_ in rows]
    n_docs, length = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    holders = Counter(w for _, c in docs for w in c)
    want = []
    for item, text in items:
        query, scores = Counter(tokens(pattern, text)), []
        for doc, c in docs:
            m = 25 + 75 * c.total() * n_docs // length
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                        * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) for w, times in query.items() if c[w])
            scores += [(-score, doc)] if score else []
        want += [(str(item), rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    got = [(str(r.item_id), r["rank"], r.doc_id, r.score) for r in lexical_search.top_documents(*tables).collect()]
    assert sorted(got) == sorted(want)


def test_search_stops_early():
    import numpy as np
    n = 50_000
    impact = np.where(np.arange(n) < 20, 1000 - np.arange(n), 5)
    shard = lexical_search.Shard(n, np.repeat([0, 1], n), np.tile(np.arange(n), 2), np.tile(impact, 2))
    read = []
    shard.doc = type("Counted", (np.ndarray,), {"__getitem__": lambda s, at: read.append(np.size(at)) or np.ndarray.__getitem__(s, at)})(
        shard.doc.shape, shard.doc.dtype, shard.doc.copy())
    docs, scores = shard.search({0: 1, 1: 2}, 10)
    assert list(docs) == list(range(10)) and scores[0] == 3000
    # Besides whole lists handed to the look-up, few places are read.
    assert sum(s for s in read if s < n) < 1000


@pytest.mark.parametrize("entries", [40, 500_000])
def test_divergence_equals_summing_over_all_terms(tables, rows, entries, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(source_divergence, "_SLICE_BYTES", 2000)
    monkeypatch.setattr(source_divergence, "_GATHERED", 16)
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = tokens(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    want = []
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= 10]
        groups = {source: c for (own, source), c in counts.items() if own == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return [1 + 10 ** 9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept]
        p, everywhere = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for source in groups:
            pairs = [(-sum((a - b) ** 2 // (a + b) for a, b in zip(p[source], p[peer])), peer.encode()) for peer in groups if peer != source]
            terms = [(-((a - b) ** 2 // (a + b)), t.encode()) for t, a, b in zip(kept, p[source], everywhere)
                     if groups[source][t] and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                want += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    assert sorted(map(tuple, source_divergence.divergence(tables[0]).collect())) == sorted(want)


def test_large_counts_stay_exact():
    import numpy as np
    counts, total = [10 ** 13, 3, 0], 2 * 10 ** 13 + 7
    want = [1 + 10 ** 9 * (c + 2) // (total + 10) for c in counts]
    assert list(source_divergence.probability(np.array(counts), np.array(total), 5)) == want


def test_empty_tables(tables):
    docs, items = tables
    none, no_items = docs.limit(0), items.limit(0)
    assert winnowing.contamination(none, items).isEmpty()
    assert {(r.n_hit, len(r["items"])) for r in winnowing.contamination(docs, no_items).collect()} == {(0, 0)}
    assert lexical_search.top_documents(none, items).isEmpty() and lexical_search.top_documents(docs, no_items).isEmpty()
    assert source_divergence.divergence(none).isEmpty()
