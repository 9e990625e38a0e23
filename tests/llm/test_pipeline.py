"""The corpus pipeline's stages after the classifier, on made-up texts and a made-up secret."""

import random

import corpus_pipeline


def test_prepared_texts_come_with_their_batches(spark, scratch_root):
    rng = random.Random(8)
    own = [" ".join(f"w{rng.randrange(5000)}" for _ in range(120)) for _ in range(32)]
    secret = "AKIA" + "Q7" * 8
    texts = [(i, f"shared line of this site\n{t}") for i, t in enumerate(own[:25])]
    texts += [(30, f"{own[25]}\nkey {secret}\nend"), (31, own[26]), (31, own[27]), (32, own[28]), (33, own[28]), (None, own[29])]
    docs = spark.createDataFrame([(i, t, "en", "site", len(t)) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, "unused")
    rows = docs.collect()
    want = [(i, t) for i, t in enumerate(own[:25])] + [(30, f"{own[25]}\nkey [secret]\nend"), (31, own[26]), (31, own[27]),
                                                       (32, own[28]), (None, own[29])]
    assert sorted(((r.doc_id, r.text) for r in rows), key=str) == sorted(want, key=str)
    assert all(r.batch_id and r.n_tokens <= r.bucket_tokens for r in rows)
    assert max(r.bucket_tokens for r in rows) == max(r.n_tokens for r in rows)
