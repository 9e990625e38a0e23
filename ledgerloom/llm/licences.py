"""Licence notices found through a positional index of their rarest words.

Each notice is indexed under its two words that the fewest documents hold, with
their positions in it.  A document's places of those words, shifted by these
positions, are possible starts; only starts on which both words agree are
checked word for word.  A passage holds where most of its words agree and its
mandatory words all do, so small changes of wording don't hide a licence.  All steps are built-in expressions on each row, so no
text is moved between executors.

Defined results: a null text counts as empty and scores 0; a place where too
little of a notice stands adds to the score, not to the labels; repeated rows get
equal results; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """Words that must stand in this order for the label to hold; short ones count as base places.

    With ``must``, a part of the phrase, other words may differ up to a share of 1 - `ENOUGH`.
    """
    label: str
    phrase: str
    base: bool = False
    must: str = ""


ENOUGH = 0.8
_GNU_FILE = ("is free software you can redistribute it and or modify it under the terms of the {} "
             "as published by the free software foundation")
_GNU_TEXT = "{} version 3 {} copyright c 2007 free software foundation inc"
_GPL, _LGPL, _AGPL = (f"gnu {kind}general public license" for kind in ("", "lesser ", "affero "))

#: Short names and titles, openings of the licence texts, and the notices that files carry.
NOTICES = (
    Notice("mit", "under the mit license", base=True),
    Notice("apache-2", "apache license version 2", base=True),
    Notice("cc-by-nc", "cc by nc", base=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction",
           must="to deal in the software without restriction"),
    Notice("mit", "spdx license identifier mit"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except "
                       "in compliance with the license", must="apache license version 2"),
    Notice("apache-2", "apache license v2"),
    Notice("apache-2", "apache license v 2"),
    Notice("apache-2", "apache license 2 0"),
    Notice("apache-2", "spdx license identifier apache 2 0"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nc", "creative commons attribution non commercial"),
    Notice("cc-by-nc", "creativecommons org licenses by nc"),
    Notice("gpl", "under the gnu general public license"),
    Notice("gpl", "under the terms of the gnu general public license"),
    Notice("gpl", "gnu general public license version"),
    Notice("gpl", "gnu general public license v2"),
    Notice("gpl", "gnu general public license v3"),
    Notice("gpl", _GNU_FILE.format(_GPL), must=_GPL),
    Notice("gpl", _GNU_TEXT.format(_GPL, "29 june 2007"), must=_GPL),
    Notice("gpl", "spdx license identifier gpl"),
    Notice("lgpl", _LGPL),
    Notice("lgpl", "gnu library general public license"),
    Notice("lgpl", "spdx license identifier lgpl"),
    Notice("agpl", _AGPL),
    Notice("agpl", "spdx license identifier agpl"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("bsd", "use of this source code is governed by a bsd style license"),
    Notice("bsd", "under the bsd license"),
    Notice("bsd", "spdx license identifier bsd"),
    Notice("mpl-2", "mozilla public license version 2"),
    Notice("mpl-2", "mozilla public license v 2"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
           must="mozilla public license v 2"),
    Notice("mpl-2", "spdx license identifier mpl 2"),
    Notice("isc", "permission to use copy modify and or distribute this software"),
    Notice("isc", "permission to use copy modify and distribute this software for any purpose with or without fee"),
    Notice("isc", "spdx license identifier isc"),
)
#: Runs of ASCII letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _strings(values) -> Column:
    return F.array(*map(F.lit, values))


def document_frequencies(texts: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """How many rows hold each word of ``vocabulary``; the result is as small as that set."""
    found = texts.select(F.explode(F.array_intersect("words", _strings(sorted(vocabulary)))).alias("word"))
    return {r.word: r["count"] for r in found.groupBy("word").count().collect()}


def _index(notices, frequency: dict[str, int]) -> tuple[Column, list[str]]:
    """The notices with their two rarest words and these words' places, and all such words."""
    rows, rare = [], set()
    for n in notices:
        own = n.phrase.split()
        a, b = sorted(set(own), key=lambda w: (frequency.get(w, 0), w))[:2]
        rare |= {a, b}
        must = (n.must or n.phrase).split()
        at_must = next(i for i in range(len(own)) if own[i:i + len(must)] == must)
        rows.append(F.struct(
            F.lit(at_must).alias("at_must"), F.lit(len(must)).alias("n_must"),
            F.lit(n.label).alias("label"), F.lit(n.base).alias("base"), _strings(own).alias("phrase"),
            F.lit(a).alias("a"), F.lit(own.index(a)).alias("at_a"),
            F.lit(b).alias("b"), F.lit(own.index(b)).alias("at_b")))
    return F.array(*rows), sorted(rare)


def find_notices(docs: DataFrame, notices=NOTICES, key: str = "doc_id") -> DataFrame:
    """(key, n_words, found) of every row.

    found lists start, label, base, the share of words that agree, and whether the notice holds.
    """
    texts = docs.select(F.col(key), words(F.col("text")).alias("words"))
    index, rare = _index(notices, document_frequencies(texts, {w for n in notices for w in n.phrase.split()}))
    places = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda p: p["word"].isin(rare))
    marked = texts.select(key, "words", F.when(F.arrays_overlap("words", _strings(rare)), places)
                          .otherwise(F.filter(places, lambda p: F.lit(False))).alias("places"))

    def starts(word: Column, at: Column) -> Column:
        return F.transform(F.filter("places", lambda p: p["word"] == word), lambda p: p["at"] - at)

    def check(n: Column) -> Column:
        both = F.filter(F.array_intersect(starts(n["a"], n["at_a"]), starts(n["b"], n["at_b"])), lambda s: s >= 0)

        def place(s: Column) -> Column:
            here = F.slice("words", s + 1, F.size(n["phrase"]))
            agree = F.zip_with(here, n["phrase"], lambda x, y: F.coalesce(x == y, F.lit(False)))
            share = F.size(F.filter(agree, lambda x: x)) / F.size(n["phrase"])
            must = F.forall(F.slice(agree, n["at_must"] + 1, n["n_must"]), lambda x: x)
            return F.struct(s.alias("start"), n["label"].alias("label"), n["base"].alias("base"),
                            share.alias("share"), ((share >= ENOUGH) & must).alias("holds"))
        return F.transform(both, place)
    found = F.when(F.size("places") > 0, F.flatten(F.transform(index, check)))
    return marked.select(key, F.size("words").cast("long").alias("n_words"), found.alias("found"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the places of the short notices."""
    found = find_notices(spark.read.parquet(f"{root}/documents.parquet"))
    whole = F.filter("found", lambda f: f["holds"])
    base = F.filter(whole, lambda f: f["base"])

    def labels(hits: Column) -> Column:
        names = F.array_sort(F.array_distinct(F.transform(hits, lambda f: f["label"])))
        return F.coalesce(F.array_join(names, ","), F.lit(""))
    starts = F.transform(base, lambda f: f["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.coalesce(F.size(base), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(whole).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["share"])), F.lit(0.0)).alias("score"))
