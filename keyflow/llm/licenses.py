"""Finds licence notices in documents.

Texts and licence templates are cut into words and hashed in shingles of five.
Every two consecutive shingles are one window, so windows overlap. A window's
MinHash signature has two bands: its smallest hash in rising and in falling
order. Two equal windows collide in both bands, and a notice of a single shingle
collides in one of them with every window that holds it. Where a text contains
at least 0.8 of a template's shingles, two neighbours are always among them, so
the probability of retrieving the template is one. Retrieved templates are then
compared with the text exactly. Notices of fewer than five words are one short
shingle, looked up in the texts that hold all their words.

A full licence text is found by its title or opening words, which no other
licence shares.

Templates are a parameter of the job and small, so they travel inside the plan:
one pass over the documents, without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.text import let, read_table, up_to, whole_text, word_grams, words

SHINGLE = 5
CONTAINMENT = 0.8

#: Common notices by licence. Where a licence has several, each is a template of its own.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL", "under the terms of the GNU Library General Public License as published by the Free Software Foundation"),
    ("AGPL", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("GFDL", "under the terms of the GNU Free Documentation License"),
    ("ISC", "distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("CDDL", "subject to the terms of the Common Development and Distribution License"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
    ("EUPL", "Licensed under the EUPL"),
    ("All rights reserved", "All rights reserved"),
    # Titles and openings of full texts.
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "Preamble The GNU General Public License is a free, copyleft license"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "Preamble The GNU Affero General Public License is a free, copyleft license"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
]

FOUND = "array<struct<license: string, containment: double, word_at: int>>"


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def band(hashes: Column, smallest) -> Column:
    """``smallest`` of each window over an array of shingles. The last window holds the last shingle alone."""
    return up_to(F.size(hashes) - 1, lambda at: F.transform(at, lambda i: smallest(F.get(hashes, i), F.get(hashes, i + 1))))


def longs(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def templates(spark: SparkSession, notices: list[tuple[str, str]]) -> tuple[Column | None, list[tuple[str, list[int]]]]:
    """The notices as a literal array of ``(license, shingles, rising, falling)``, and those of fewer than five words as
    ``(license, word hashes)``. Notices without a word are refused."""
    rows = spark.createDataFrame(notices, "license string, text string").select("license", "text", word_hashes(F.col("text")).alias("words"))
    rows = rows.withColumn("shingles", word_grams(F.col("words"), SHINGLE))
    bands = [band(F.col("shingles"), F.least).alias("rising"), band(F.col("shingles"), F.greatest).alias("falling")]
    found = rows.select("license", "text", "words", F.array_distinct("shingles").alias("shingles"), *bands).collect()
    if empty := [r.text for r in found if not r.words]:
        raise ValueError(f"notices need at least one word: {empty}")
    long = [F.struct(F.lit(r.license).alias("license"), *(longs(r[c]).alias(c) for c in ("shingles", "rising", "falling"))) for r in found if r.shingles]
    return F.array(*long) if long else None, [(r.license, r.words) for r in found if not r.shingles]


def find_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per licence found in a row of ``docs``: its id, ``license``, ``containment`` and ``word_at``.

    ``containment`` is the largest share of a notice's shingles found in a stretch
    a quarter longer than the notice, and ``word_at`` the word at which that
    stretch begins (the first one, if equal). Texts without a notice, null and
    empty ones give no row. Every row is read by itself: repeated rows are
    repeated, null ids kept, and an empty table gives an empty result."""
    known, short = templates(docs.sparkSession, notices or NOTICES)

    def match(hashes: Column, notice: Column) -> Column:
        own = notice["shingles"]
        stretch = F.ceil(F.size(own) * 1.25).cast("int")
        starts = up_to(F.size(hashes) - 1, lambda at: F.filter(at, lambda i: F.array_contains(own, F.get(hashes, i))))
        share = lambda i: F.size(F.array_intersect(F.slice(hashes, i + 1, stretch), own)) / F.size(own)
        best = F.array_max(F.transform(starts, lambda i: F.struct(share(i).alias("containment"), (-i).alias("before"))))
        return F.struct(notice["license"].alias("license"), best["containment"].alias("containment"), (-best["before"]).alias("word_at"))

    def scan(hashes: Column) -> Column:
        both = F.struct(band(hashes, F.least).alias("rising"), band(hashes, F.greatest).alias("falling"))
        collide = lambda seen, t: F.arrays_overlap(seen["rising"], t["rising"]) | F.arrays_overlap(seen["falling"], t["falling"])
        # One look at the bands of all templates settles most texts.
        every = F.struct(*(F.array_distinct(F.flatten(known[c])).alias(c) for c in ("rising", "falling")))
        retrieved = let(both, lambda seen: F.when(collide(seen, every), F.filter(known, lambda t: collide(seen, t))))
        return F.filter(F.transform(retrieved, lambda t: match(hashes, t)), lambda m: m["containment"] >= CONTAINMENT)

    def scan_short(hashes: Column, name: str, own: list[int]) -> Column:
        held = reduce(and_, (F.array_contains(hashes, F.lit(w).cast("long")) for w in own))
        same = lambda i: reduce(and_, (F.get(hashes, i + n) == F.lit(w).cast("long") for n, w in enumerate(own)))
        places = F.when(held, up_to(F.size(hashes) - len(own), lambda at: F.filter(at, same)))
        return F.transform(F.slice(places, 1, 1), lambda i: F.struct(F.lit(name).alias("license"), F.lit(1.0).alias("containment"), i.alias("word_at")))

    def scan_all(hashes: Column) -> Column:
        found = [let(word_grams(hashes, SHINGLE), scan)] if known is not None else []
        found += [scan_short(hashes, *notice) for notice in short]
        return let(F.array_distinct(F.concat(*(F.coalesce(f.cast(FOUND), F.array().cast(FOUND)) for f in found))), best_of_each)

    def best_of_each(found: Column) -> Column:
        """A licence with several notices is reported once, where it fits best."""
        rank = lambda m: F.struct(m["containment"], -m["word_at"])
        return F.filter(found, lambda m: ~F.exists(found, lambda o: (o["license"] == m["license"]) & (rank(o) > rank(m))))

    return docs.select(F.col(id_col), F.inline(let(word_hashes(whole_text(text_col)), scan_all)))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in the documents of the folder."""
    return find_licenses(read_table(spark, tables, "documents"))
