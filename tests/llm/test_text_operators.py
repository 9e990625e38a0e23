"""Corpus operators against plain Python on small rows, odd ones included. All texts and secrets are made up."""

import base64
import hashlib
import io
import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import (bpe, components, cover_search, licences, line_rules, packing, quality_net, secret_scan,
                            simhash, toxicity, warc)

LONG = "lorem ipsum dolor sit amet " * 4000
KEY = "AKIA" + "Z9" * 8
TEXTS = [None, "", " \n\t ", "a", "under the MIT License", "Apache License, Version 2.0; CC BY-NC 4.0, cc by nc",
         f"x token = 'abcdef123' {KEY} " + "0a" * 12, "password: short api_key=ab", LONG, LONG, LONG + "extra",
         "Zeile eins\nZeile eins\nmit mit mit", "日本語 😀 text <|endoftext|> ok", "\x85 x\x1c y", "a###b $$$ | <x>"]


@pytest.fixture(scope="module")
def docs(spark):
    """A null text, blank and long texts, copies, and a column whose name clashes with those of operators."""
    rows = [(i, t, "s" if i % 2 else None, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").withColumn(
        "findings", F.lit(1)).withColumn("id", F.lit("x"))


def by_id(df):
    rows = df.collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r for r in rows}


def test_secrets_are_found_once_and_joined_to_all_paths(docs, tmp_path):
    ledger = str(tmp_path / "ledger")
    found = by_id(secret_scan.scan_versions(docs, ledger))
    for i, text in enumerate(TEXTS):
        want = sorted((a, b) for _, a, b in secret_scan.find_secrets(text or ""))
        assert sorted((f.start, f.end) for f in found[i].findings) == want
    assert [f.kind for f in found[6].findings] == ["assign", "access", "hex"]
    blobs = docs.sparkSession.read.parquet(ledger)
    assert blobs.count() == len({t or "" for t in TEXTS})
    secret_scan.scan_versions(docs, ledger).collect()
    assert docs.sparkSession.read.parquet(ledger).count() == blobs.count()
    newer = secret_scan.RULES[:-1] + (secret_scan.Rule("word", 1, "ipsum"),)
    again = by_id(secret_scan.scan_versions(docs, ledger, newer))
    assert len(again[8].findings) == 4000
    masked = by_id(secret_scan.mask_secrets(docs, secret_scan.scan_versions(docs, ledger)))
    assert len(masked) == len(TEXTS) and masked[0].text is None and masked[8].text == LONG
    assert masked[6].text == "x [secret]' [secret] [secret]"


def test_copies_without_an_id_are_scanned_once(spark, tmp_path):
    # Made-up secrets.
    rows = [(None, "token=abcdef1")] * 500 + [(4, "token=abcdef2")] * 3 + [(4, "x"), (5, "token=abcdef2"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    ledger = str(tmp_path / "ledger")
    found = secret_scan.scan_versions(docs, ledger).collect()
    assert spark.read.parquet(ledger).count() == 3
    assert len(found) == len(rows) and sum(len(r.findings) for r in found) == 504


def test_stages_keep_extra_columns_of_any_name(spark, tmp_path):
    own = lambda c: " ".join(f"{c}{a}{b}" for a in "abcdefgh" for b in "klmnopqr")
    names = ["dropped", "hits", "found", "hit_id", "row", "row_text", "first_id", "kept_id"]
    # Made-up secrets.
    docs = spark.createDataFrame([(i, f"{own(c)} token=abcdef{i}", "h", 0) for i, c in enumerate("st")],
                                 "doc_id long, text string, source string, n_chars long")
    docs = docs.withColumns({n: F.lit(n) for n in names})
    ruled = line_rules.apply_rules(docs)
    single = simhash.keep_one_of_each(ruled, simhash.near_duplicates(ruled))
    masked = secret_scan.mask_secrets(single, secret_scan.scan_versions(single, str(tmp_path / "ledger")))
    assert masked.columns == docs.columns and masked.count() == 2
    assert all(r.text.endswith(" [secret]") and [r[n] for n in names] == names for r in masked.collect())


def test_private_keys_are_masked_whole(spark, tmp_path):
    # Made-up letters in the form of a key.
    body = ["MIIEvQIBADANBgkq+/Ab" * 3 + "wxyz"] * 5 + ["Q0FGRQ=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF00FF00FF00FF", ""]
    keys = ["\n".join([begin, *body, end]), "\r\n".join([begin, *fields, *body, end]), "\\n".join([begin, *body, end]),
            "\n    ".join([begin, *body, end]), "\n".join([begin, *body]), "\n".join([begin, *fields, *body]), begin]
    texts = [f"Before. {key}\nAfter it, more text." for key in keys]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    masked = by_id(secret_scan.mask_secrets(docs, secret_scan.scan_versions(docs, str(tmp_path / "ledger"))))
    assert {r.text for r in masked.values()} == {"Before. [secret]\nAfter it, more text."}
    # Long runs without an end take time in proportion to their length.
    assert len(secret_scan.find_secrets((begin + "\n" + "Ab+/" * 50_000 + "-") * 5)) == 5


def test_licence_places(docs):
    found = by_id(licences.find_notices(docs))
    for i, text in enumerate(TEXTS):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(licences.WORD, low)
        want = {(k, n.label) for n in licences.NOTICES for k in range(len(words))
                if words[k:k + len(n.phrase.split())] == n.phrase.split()}
        assert found[i].n_words == len(words)
        assert {(f.start, f.label) for f in found[i].found or [] if f.share == 1} == want


def test_usual_file_notices_get_their_label(spark):
    gnu = ("# This {} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General "
           "Public License as\n# published by the Free Software Foundation, either version 3")
    notices = [
        ("gpl", gnu.format("program", "")), ("gpl", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991"),
        ("lgpl", gnu.format("library", "Lesser ")), ("agpl", gnu.format("program", "Affero ")),
        ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"),
        ("mpl-2", "Mozilla Public License Version 2.0\n====="), ("gpl", "// SPDX-License-Identifier: GPL-2.0-only"),
        ("bsd", "Use of this source code is governed by a BSD-style\n// license that can be found"),
        ("", "The general public needs no license, free software or not."), ("", None)]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(notices)], "doc_id long, text string")
    found = by_id(licences.find_notices(docs))
    assert [",".join(sorted({f.label for f in found[i].found or [] if f.holds})) for i in range(len(notices))] == [
        label for label, _ in notices]


def test_packing_keeps_every_row_and_needs_least_padding(spark, docs):
    lengths = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_tokens"))
    rows = by_id(packing.pack(lengths, buckets=3, budget=1000))
    assert len(rows) == len(TEXTS)
    for batch, members in itertools.groupby(sorted(rows.values(), key=lambda r: r.batch_id), lambda r: r.batch_id):
        members = list(members)
        assert len(members) == 1 or sum(r.bucket_tokens for r in members) <= 1000
        assert all(r.n_tokens <= r.bucket_tokens for r in members)
    sizes, counts = [1, 3, 4, 9, 10, 30], [5, 1, 7, 2, 2, 1]
    cost = lambda limits: sum(c * min(x for x in limits if x >= s) for s, c in zip(sizes, counts))
    best = min(cost((*c, 30)) for c in itertools.combinations(sizes[:-1], 2))
    assert cost(packing.best_limits(sizes, counts, 3)) == best
    assert packing.pack(lengths.limit(0)).count() == 0


def test_fingerprint_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 60, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (60, 4)).astype(np.uint64)
    points = np.unique(np.concatenate([base, base ^ flips[:, 0], base ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2]]))
    close = np.bitwise_count(points[:, None] ^ points) <= 2
    reach = close.copy()
    for _ in range(8):
        reach = reach @ reach
    want = reach.argmax(axis=1)
    group = simhash.link_groups(points)
    assert len(set(zip(group, want))) == len(set(group)) == len(set(want))
    # Every close pair meets in a shard, however small the shards are.
    tree = simhash.VantageTree(points, leaf=4)
    at, shard = tree.shards(points)
    shards = [set(shard[at == i]) for i in range(len(points))]
    assert tree.leaves > 4 and all(shards[i] & shards[j] for i, j in zip(*np.nonzero(close)))
    # The way for shards that can't be divided finds the same groups.
    rows = [(int(i), int(p)) for i, p in enumerate(points.view(np.int64))]
    links = simhash._links_by_neighbour(spark.createDataFrame(rows, "node long, fp long"))
    roots = {r.id: r.root for r in components.smallest_reachable(spark, links).collect()}
    assert [roots.get(i, i) for i in range(len(points))] == want.tolist()


def test_large_shards_are_divided_by_the_tree(spark, monkeypatch):
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 62, 400, dtype=np.uint64)
    one, two = (np.uint64(1) << rng.integers(0, 62, 400).astype(np.uint64) for _ in range(2))
    points = np.unique(np.concatenate([base, base ^ one, base ^ one ^ two]))
    rows = [(int(p), int(p), 1) for p in points]
    monkeypatch.setattr(simhash, "MAX_SHARD", 150)
    shards, whole = simhash._divide(spark.createDataFrame(rows, "fp long, node long, shard long"))
    members = shards.toPandas().groupby("shard")["fp"].apply(set)
    assert whole is None and len(members) > 8 and members.map(len).max() <= 150
    close = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points) <= 2, 1))
    assert len(close) > 800
    assert all(any({int(points[i]), int(points[j])} <= m for m in members) for i, j in close)
    # Within a few bits of each other, fingerprints can't be divided, and are handed back whole.
    near = [(1 << i | 1 << j, 0, 1) for i in range(30) for j in range(i)]
    shards, whole = simhash._divide(spark.createDataFrame(near, "fp long, node long, shard long"))
    assert {r.fp for r in shards.collect()} | {r.fp for r in whole.collect() if whole} == {r[0] for r in near}


def test_near_duplicates_of_odd_texts(docs):
    rows = by_id(simhash.near_duplicates(docs))
    fps = [simhash.fingerprint(t) for t in TEXTS]
    assert [rows[i].fp % (1 << 64) for i in range(len(TEXTS))] == fps
    assert rows[1].component_id == rows[2].component_id == 0 and rows[9].component_id == 8
    kept = simhash.keep_one_of_each(docs, simhash.near_duplicates(docs))
    assert kept.columns == docs.columns and kept.filter("doc_id in (1, 2, 9)").count() == 0


def test_bpe_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs, rows = Tokenizer.from_file(path), by_id(bpe.encode_and_decode(docs, path, tokens=True))
    for i, text in enumerate(TEXTS):
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids and rows[i].n_tokens == len(ids)
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_bpe_splits_every_character_like_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        ours = bpe.ByteBpe(f.read(), bpe.unknown_characters())
    every = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000 and (i < 0x20000 or i % 16 == 0 or i >= 0xE0000 and i < 0xE0200)]
    lines = [" ".join(f"a{c}'ll 1{c}2" for c in every[i:i + 500]) for i in range(0, len(every), 500)]
    for line, ids in zip(lines, ours.encode(lines)):
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode(line, add_special_tokens=False).ids


def test_repeated_token_starts_are_scanned_in_linear_time():
    # Made up for the test: the beginnings of a web token, without its other parts.
    text = "eyJ" * 300_000
    assert secret_scan.find_secrets(text, secret_scan.SERVICE_RULES) == []
    token = "eyJ" + "a" * 9 + ".eyJ" + "b" * 9 + "." + "c" * 9
    assert secret_scan.find_secrets(f"x={token};", secret_scan.SERVICE_RULES) == [("jwt", 2, 2 + len(token))]


def test_pages_survive_the_archive(spark, tmp_path):
    html = [None, "", "<p>a</p>", "<p>a</p>", LONG + "WARC/1.1\r\n\r\n", "é" * 50_000, LONG + "WARC/1.1\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://x.example/\n{i}" if i else None, t) for i, t in enumerate(html)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), segment_bytes=10_000)
    rows = by_id(warc.archived_pages(spark, str(tmp_path / "w")))
    for i, text in enumerate(html):
        data, first = (text or "").encode(), [t or "" for t in html].index(text or "")
        assert rows[i].payload_bytes == len(data) and rows[i].problem is None
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if first == i else ("revisit", first))


def test_every_record_names_its_target():
    for url, target in (("http://x.example/a b", "http://x.example/a%20b"), (None, "urn:x-page:7"), ("", "urn:x-page:7")):
        records = warc.page_records(7, url, LONG, None, "2024-01-01T00:00:00Z", 10_000)
        read = list(warc.parse_records(io.BytesIO(b"".join(r + b"\n" for r in records))))
        assert len(read) > 2 and {fields["warc-target-uri"] for fields, _ in read} == {target}


def test_line_rules_drop_shared_lines_but_not_copies(spark):
    own = lambda i: " ".join(f"w{i}x{k}{'abcdefghij'[k % 10]}" for k in range(60))
    letters = lambda i: "".join("abcdefghij"[int(c)] for c in str(i))
    rows = [(i, "Home | About | Contact\n" + own(letters(i)), "h") for i in range(30)]
    rows += [(100 + i, own("copy"), "h") for i in range(40)] + [(200, None, None), (201, "same again " * 60, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = by_id(line_rules.judge(docs))
    assert all(judged[i].kept and len(judged[i].dropped) == 1 for i in range(30))
    assert all(judged[100 + i].kept and not judged[100 + i].dropped for i in range(40))
    assert not judged[200].kept and judged[201].n_repeat_words == 120
    kept = by_id(line_rules.apply_rules(docs.withColumn("n_chars", F.lit(0).cast("long"))))
    assert len(kept) == 70 and kept[3].text == own("d")


def test_lines_are_counted_by_the_documents_that_carry_them(spark):
    letters = lambda i: "".join("abcdefghij"[int(c)] for c in str(i))
    shared = ["a long notice that stands on every page of the host " * 8, "another long notice of it " * 9, "Home | About"]
    rows = [(i, "\n".join([*shared, f"own words {letters(i)}"]), "two long lines") for i in range(30)]
    # One menu on 30 pages, and on 60 copies of one more page.
    own = lambda i: " ".join(f"w{letters(i)}x{letters(k)}" for k in range(60))
    rows += [(None if i == 7 else 100 + i, "Menu\n" + own(min(i, 30)), "copies") for i in range(90)]
    judged = line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    pages = [r for r in judged if r.host == "two long lines"]
    assert len(pages) == 30 and all(len(r.dropped) == 3 and not r.kept for r in pages)
    copies = [r for r in judged if r.host == "copies"]
    assert len(copies) == 90 and all(len(r.dropped or []) == 1 and r.kept for r in copies)


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.floor(64 * rng.normal(0, 0.2, (900, 8)) + 20 * rng.integers(0, 4, (900, 1)))
    x[300:400] = x[300]  # ties
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, v array<double>")
    got = cover_search.greatest_products(vectors, F.col("vec_id") % 20 == 0, k=7).collect()
    want = {(q, r + 1, int(j), int(x[q] @ x[j])) for q in range(0, 900, 20)
            for r, j in enumerate([j for j in np.lexsort((np.arange(900), -(x @ x[q]))) if j != q][:7])}
    assert set(map(tuple, got)) == want
    assert cover_search.greatest_products(vectors.limit(0), F.lit(True)).count() == 0


def test_classifiers_on_held_out_rows(spark):
    rng = np.random.default_rng(9)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo", "wu")]
    rows = []
    for i in range(900):
        text, good, toxic = list(rng.choice(words, 40)), int(i % 4 != 0), int(i % 5 == 1)
        text = [w.upper() + "!!" for w in text] if not good else text
        rows.append((i, " ".join(text + ["scoundrel", "Scoundrels"] * toxic), good, toxic))
    table = spark.createDataFrame(rows + [(900, None, None, None), (901, "", 1, 0)],
                                  "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    net, grades = quality_net.train(docs, labels), toxicity.train(docs, labels)
    scored = by_id(docs.select("doc_id", quality_net.quality_score(net, F.col("text")).alias("q"),
                               toxicity.severity(grades, F.col("text")).alias("t")))
    assert np.mean([(scored[i].q >= 0.5) == good for i, _, good, _ in rows]) > 0.98
    assert np.mean([(scored[i].t.score >= 0.5) == toxic for i, _, _, toxic in rows]) > 0.98
    assert 0 <= scored[900].q <= 1 and scored[900].t.score < 0.5
    assert Counter(np.diff(grades.thresholds) > 0)[False] == 0
    nothing = quality_net.train(docs, labels.limit(0))
    assert by_id(docs.select("doc_id", quality_net.quality_score(nothing, F.col("text"))))[5][1] == 0.5


def test_severity_follows_the_number_of_toxic_words(spark):
    rng = np.random.default_rng(4)
    marks, rows = ["scoundrel", "villain", "blackguard", "rascally"], []
    for i in range(1200):
        n = i // 4 % 3 + 1 if i % 4 == 0 else 0
        rows.append((i, " ".join([*rng.choice(["ka", "lo", "mi", "nu"], 9), *rng.choice(marks, n, replace=False)]), int(n > 0), n))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, n int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    mean = {n: np.mean([model.above(t).sum() for _, t, _, k in rows if k == n]) for n in range(4)}
    assert all(abs(mean[n] - n) < 0.4 for n in range(4))


def test_stages_keep_texts_without_an_id_and_both_texts_of_an_id(spark, tmp_path):
    own = lambda c: " ".join(f"{c}{a}{b}" for a in "abcdefgh" for b in "klmnopqr")
    texts = {c: f"{own(c)} token={c}secret{c}" for c in "stuv"}
    rows = [(None, texts["s"]), (None, texts["t"]), (7, texts["u"]), (7, "x " + texts["v"])]
    docs = spark.createDataFrame([(i, t, "h", 0) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    assert sorted(r.text for r in line_rules.apply_rules(docs).collect()) == sorted(t for _, t in rows)
    masked = secret_scan.mask_secrets(docs, secret_scan.scan_versions(docs, str(tmp_path / "ledger"))).collect()
    assert sorted(r.text for r in masked) == sorted(t[:t.index("token")] + "[secret]" for _, t in rows)


def test_one_row_of_each_text_is_left(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(5, a), (7, a), (7, b), (9, b), (3, c), (3, c), (None, "x"), (None, "x"), (None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_of_each(docs, simhash.near_duplicates(docs)).collect()
    assert Counter(map(tuple, kept)) == Counter([(5, a), (7, b), (3, c), (None, "x"), (None, "y")])
