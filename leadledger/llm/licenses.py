"""License notices in texts by MinHash over word windows, in DataFrame functions only.

Texts and notices are cut into overlapping windows of words, and each window has a
MinHash signature of its three-word shingles with one value a band.  A notice of five
words or more shares at least half of some text window's shingles, so with 12 bands it is missed
once in 4,000 times at worst; longer notices have several windows and are missed far less often.
Notices of three or four words would be a small part of a window, so the text is searched
for each of their shingles instead.  A shared band or shingle retrieves the notice.  It matches where enough of its
shingles stand together in the text around that window, which is checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import materialize

#: Notices by SPDX identifier, as projects and pages print them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
]
SHINGLE, WINDOW, STRIDE = 3, 8, 3
#: Notices of fewer words are searched for by single shingles.
LEAST_WORDS = 5
#: One number for each band: exclusive or with it puts the shingles' hashes in another order.  Their first bits decide
#: most, so the numbers are spread evenly over all 64 bits, the sign among them.
SEEDS = [k * 0x9E3779B97F4A7C15 % 2 ** 64 - 2 ** 63 for k in range(1, 13)]


def words_of(text: Column) -> Column:
    """The text's words in lower case: runs of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def shingles_of(words: Column) -> Column:
    """Hashes of every three words in a row; none where there are fewer."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(0), F.size(words) - SHINGLE)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda k: F.xxhash64(F.get(words, k), F.get(words, k + 1), F.get(words, k + 2)))


def once(rows: DataFrame, keys: list, columns: dict[str, Column]) -> DataFrame:
    """`keys` and `columns` of the rows.  Going through a generator keeps the optimiser from moving a column's
    expression into a later lambda, where it would be computed for every element."""
    return rows.select(*keys, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def in_order(hashes: str, seed: int) -> Column:
    """The hashes in the order of one band: the least comes first."""
    return F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(seed)))


def least_in_windows(ordered: str) -> Column:
    """The least value of each window."""
    return F.transform("starts", lambda start: F.array_min(F.slice(ordered, start, WINDOW - SHINGLE + 1)))


def window_bands(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, start, band, value) for each window of the column `shingles`; start counts words from 1."""
    names = [f"band{k}" for k in range(len(SEEDS))]
    starts = F.sequence(F.lit(1), F.size("shingles"), F.lit(STRIDE))
    ordered = once(rows.where(F.size("shingles") > 0), keys, {"starts": starts} | {n: in_order("shingles", s) for n, s in zip(names, SEEDS)})
    least = ordered.select(*keys, "starts", *[least_in_windows(n).alias(n) for n in names])
    windows = least.select(*keys, F.inline(F.arrays_zip("starts", *names)))
    return windows.select(*keys, F.col("starts").alias("start"), F.posexplode(F.array(*names)).alias("band", "value"))


def single_shingles(rows: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """(keys, start, band, value) for each place in the column `shingles` of one in `wanted` (value); band is -1."""
    sought = wanted.agg(F.collect_set("value").alias("sought"))
    some = rows.crossJoin(F.broadcast(sought)).where(F.arrays_overlap("shingles", "sought"))
    places = some.select(*keys, "sought", F.posexplode("shingles").alias("place", "value"))
    return places.where(F.array_contains("sought", F.col("value"))).select(*keys, (F.col("place") + 1).alias("start"), F.lit(-1).alias("band"), "value")


def find_licenses(docs: DataFrame, notices: DataFrame, containment: float = 0.9) -> DataFrame:
    """(doc_id, licenses, n_notices) for every row of `docs` (doc_id, text): the names, each once and sorted, of the
    `notices` (license, notice) in the text, and how many places hold one.

    A place holds a notice if at least `containment` of its distinct shingles are among the words around a window that
    retrieved it, no further off than the notice is long.  Null and empty texts hold none, nor are notices of fewer
    than three words found.  Rows that repeat a doc_id and text have the same result."""
    words = once(docs, ["doc_id", F.xxhash64("text").alias("text_key")], {"words": words_of(F.col("text"))})
    keyed = once(words, ["doc_id", "text_key"], {"shingles": shingles_of(F.col("words"))})
    known = materialize(notices.select("license", words_of(F.col("notice")).alias("words")).select(
        "license", F.size("words").alias("length"), shingles_of(F.col("words")).alias("shingles")))
    long = window_bands(known.where(F.col("length") >= LEAST_WORDS), ["license", "length", "shingles"]).drop("start")
    short = known.where(F.col("length") < LEAST_WORDS).select("license", "length", "shingles", F.lit(-1).alias("band"), F.explode("shingles").alias("value"))
    wanted = long.unionByName(short).withColumnRenamed("shingles", "notice")
    windows = window_bands(keyed, ["doc_id", "text_key"]).unionByName(single_shingles(keyed, ["doc_id", "text_key"], short))
    found = windows.join(wanted.distinct(), ["band", "value"]).select("doc_id", "text_key", "start", "license", "length", "notice")
    by_row = materialize(found.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("start", "license", "length", "notice")).alias("found")))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    same_row = texts["doc_id"].eqNullSafe(by_row["_id"]) & (texts["text_key"] == by_row["_key"])
    words = once(texts.join(by_row, same_row), ["_id", "_key", "found"], {"words": words_of(F.col("text"))})
    placed = once(words, ["_id", "_key", "found"], {"shingles": shingles_of(F.col("words"))})

    def first_place(hit: Column) -> Column:
        """Where the notice's first shingle in the text around the window stands, or null if too few are there."""
        start = F.greatest(hit["start"] - hit["length"], F.lit(1))
        around = F.slice("shingles", start, 2 * hit["length"] + WINDOW)
        shared = F.array_intersect(hit["notice"], around)
        enough = F.size(shared) >= containment * F.size(F.array_distinct(hit["notice"]))
        return F.when(enough, F.struct(hit["license"].alias("license"), (start + F.array_position(around, F.get(shared, F.lit(0)))).alias("at")))

    hits = F.array_distinct(F.filter(F.transform("found", first_place), lambda hit: hit.isNotNull()))
    held = placed.select("_id", "_key", hits.alias("hits")).dropDuplicates(["_id", "_key"])
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return rows.join(held, rows["doc_id"].eqNullSafe(held["_id"]) & (rows["text_key"] == held["_key"]), "left").select(
        "doc_id", F.coalesce(F.array_sort(F.array_distinct("hits.license")), F.array().cast("array<string>")).alias("licenses"),
        F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.createDataFrame(NOTICES, "license string, notice string"))
