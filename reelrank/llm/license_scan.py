"""License scans: which licence notices a text carries, with Spark expressions only.

Word shingles of a text are cut into overlapping windows.  A window's MinHash
values retrieve the templates that have a window with an equal value, and the
exact share of a template's shingles in the text then decides.  Notices are
few and short, so their windows and shingles are constants of the query, and
every text is judged where it lies: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

# Public notices by licence, as they commonly stand in texts and source files.
NOTICES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
     " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
     ' (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,'
     " publish, distribute, sublicense, and/or sell copies of the Software"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
     " as published by the Free Software Foundation"),
    ("LGPL", "Licensed under the GNU Lesser General Public License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("All-rights-reserved", "All rights reserved."),
]


def bands_for(similarity: float, recall: float) -> int:
    """One-row bands needed so that windows of this similarity share a band with this probability."""
    return max(1, ceil(log(1 - recall) / log(1 - similarity)))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used.

    A function inside another array function would compute it for each element.
    """
    return F.transform(F.array(value), use)[0]


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, case and punctuation aside."""
    return F.transform(F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles_of(words: Column, n: int = SHINGLE_WORDS) -> Column:
    """Hashes of every run of n words; fewer words are one run, and no word is none."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - n, F.lit(0)))
    runs = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(n))))
    return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<bigint>"))


def window_bands(shingles: Column, width: int, step: int, bands: int) -> Column:
    """MinHash values of every window of ``width`` shingles, begun every ``step``.

    Shingle hashes are random bits, so flipping fixed ones of them gives each
    band its own random order.  The band number is part of the value.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(shingles) - width + 1, F.lit(1)), F.lit(step))

    def band(k: int) -> Column:
        # As a signed number, so that the sign, which decides the order first, is flipped as well.
        bits = (k * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63)
        flipped = F.transform(shingles, lambda s: s.bitwiseXOR(F.lit(bits).cast("bigint")))
        return with_value(flipped, lambda f: F.transform(starts, lambda i: F.array_min(F.slice(f, i, width)).bitwiseXOR(F.lit(k))))

    return F.concat(*(band(k) for k in range(bands)))


def _constants(spark: SparkSession, notices: list[tuple[str, str]], width: int, bands: int) -> list[dict]:
    """Shingles and window values of every notice, computed by the same expressions as those of texts."""
    rows = spark.createDataFrame([(k, name, text) for k, (name, text) in enumerate(notices)], "k int, license string, text string")
    rows = rows.withColumn("words", word_hashes(F.col("text"))).select("k", "license", F.size("words").alias("n_words"), with_value(F.col("words"), lambda w: shingles_of(w)).alias("shingles"))
    rows = rows.withColumn("long", F.size("shingles") >= 2 * width - 1)
    rows = rows.withColumn("bands", F.when(F.col("long"), with_value(F.col("shingles"), lambda s: window_bands(s, width, 1, bands))))
    return [r.asDict() | {"shingles": sorted(set(r["shingles"]))} for r in rows.where(F.size("shingles") > 0).orderBy("k").collect()]


def scan_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] | None = None, min_containment: float = 0.8, width: int = 8, min_similarity: float = 0.5, recall: float = 0.99
) -> DataFrame:
    """One row for each document and licence found: doc_id, license, containment.

    Texts have a window of ``width`` shingles every ``width`` shingles, notices
    one at every place, so an unchanged notice of twice that length always
    holds a text window whole.  For shorter notices a window is one shingle.
    Null and empty texts carry none, repeated rows give repeated results, an
    empty table gives an empty result, and other columns are ignored.
    """
    bands = bands_for(min_similarity, recall)
    known = _constants(docs.sparkSession, NOTICES if notices is None else notices, width, bands)
    longs = lambda values: F.array(*map(F.lit, sorted(set(values)))).cast("array<bigint>")
    windows = longs(v for n in known if n["long"] for v in n["bands"])
    single = longs(v for n in known if not n["long"] for v in n["shingles"])

    # Notices of fewer words than a shingle are looked up as runs of their own length.
    lengths = sorted({n["n_words"] for n in known if n["n_words"] < SHINGLE_WORDS})

    def notice(n: dict, shingles: Column, met: Column) -> Column:
        share = F.size(F.array_intersect(shingles, longs(n["shingles"]))) / len(n["shingles"]) if n["n_words"] >= SHINGLE_WORDS else F.lit(1.0)
        retrieved = F.arrays_overlap(met, longs(n["bands"] if n["long"] else n["shingles"]))
        return F.when(retrieved & (share >= min_containment), F.struct(F.lit(n["license"]).alias("license"), share.alias("containment")))

    def found(words: Column, shingles: Column) -> Column:
        short = [F.array_intersect(shingles_of(words, n), single) for n in lengths]
        met = F.concat(F.array_intersect(window_bands(shingles, width, width, bands), windows), F.array_intersect(shingles, single), *short)
        return with_value(met, lambda m: F.when(F.size(m) > 0, F.array_compact(F.array(*(notice(n, shingles, m) for n in known)))))

    notices_of = with_value(word_hashes(F.col("text")), lambda w: with_value(shingles_of(w), lambda s: found(w, s)))
    # An outer explode, as a plain one would compute the notices twice, once to look for empty lists.
    each = docs.select("doc_id", F.explode_outer(notices_of).alias("f")).where("f is not null")
    # Several notices may name one licence; the best match stands for it.
    return each.groupBy("doc_id", "f.license").agg(F.max("f.containment").alias("containment"))
