"""Language identification with rank-order n-gram profiles.

Each language has a profile: its most frequent n-grams of one to three bytes, by
rank.  A text's own most frequent n-grams are ranked too, and the language with
the smallest sum of rank differences (the out-of-place distance) is predicted.

Texts are lower-cased; everything but letters and non-ASCII characters separates
words.  Equal counts are ranked by n-gram and equal distances go to the first
language by name, so results do not depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import add_columns, in_fold, pieces, utf8

UNKNOWN = "und"
PROFILE_SIZE = 300
#: N-grams are counted and ranked over so much text at once.
PIECE_BYTES = 256 << 10

#: Byte classes: 0 separates words, then a-z, then the bytes of non-ASCII characters.
LETTERS = np.zeros(256, np.int32)
LETTERS[ord("a"):ord("z") + 1] = np.arange(1, 27)
LETTERS[0x80:] = np.arange(27, 155)
BASE = 155
GRAMS = BASE ** 3


def grams_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of all texts as numbers, and the text that each belongs to.  The separators around a word count as
    its first and last letter."""
    spaced = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "", " ")
    data, bounds = utf8(spaced)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    c = LETTERS[data]
    b, a = np.concatenate([[0], c[:-1]]).astype(np.int32), np.concatenate([[0, 0], c[:-2]])[:len(c)].astype(np.int32)
    one, two, three = c > 0, (b > 0) | (c > 0), b > 0
    grams = [c[one], (b * BASE + c)[two], ((a * BASE + b) * BASE + c)[three]]
    # Shorter n-grams hold fewer letters than their first digit says, so the three kinds are told apart by an offset.
    grams[0], grams[1] = grams[0] + GRAMS, grams[1] + GRAMS + BASE
    return np.concatenate(grams), np.concatenate([row[one], row[two], row[three]])


def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n): how often each n-gram occurs in the batches (text, lang) by language; it may come in several rows."""
    totals: dict = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for name, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen], pa.int64())],
                                             names=["lang", "gram", "n"])
        totals.clear()

    seen = 0
    for batch in pieces(batches, "text", PIECE_BYTES):
        grams, row = grams_of(batch.column("text"))
        seen += len(grams)
        if seen > 1 << 30:  # before a 32-bit count can be full
            yield from rows()
            seen = len(grams)
        coded = batch.column("lang").dictionary_encode()
        lang = coded.indices.to_numpy()[row]
        for k, name in enumerate(coded.dictionary.to_pylist()):
            if name not in totals:
                if len(totals) == 4:  # a table takes 16 MB
                    yield from rows()
                totals[name] = np.zeros(1 << 22, np.int32)
            np.add.at(totals[name], grams[lang == k], np.int32(1))
    yield from rows()


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """(lang, gram, place): the `size` most frequent n-grams of each language over all rows of `docs` (text, lang).
    Rows without text or language teach nothing."""
    labelled = docs.select("text", "lang").dropna()
    counts = labelled.mapInArrow(count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(by_count) - 1).where(F.col("place") < size).drop("n")


def identify_language(docs: DataFrame, profiles: DataFrame, keep: list[str] | None = None,
                      size: int = PROFILE_SIZE) -> DataFrame:
    """`docs` with lang_pred and score, from its column text.

    lang_pred is a language of `profiles`, or `und` (score 0) for a text that is null or has no letter, and for every
    text where there are no profiles.  score is 1 less the distance as a share of the largest possible one.  Columns
    of these names are replaced.  `profiles` reaches the driver and the workers: `size` rows for each language."""
    rows = profiles.collect()
    langs = sorted({r.lang for r in rows})
    known = np.array(sorted({r.gram for r in rows}), np.int64)
    places = np.full((len(langs), len(known) + 1), size, np.int64)  # the last column: n-grams of no profile
    for r in rows:
        places[langs.index(r.lang), np.searchsorted(known, r.gram)] = r.place
    names = pa.array([*langs, UNKNOWN], pa.string())
    shared = docs.sparkSession.sparkContext.broadcast((known, places))

    def predict(texts: pa.Array) -> list:
        known, places = shared.value
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not len(places) or not letters.any():
            return [pa.array([UNKNOWN] * len(texts), pa.string()), np.zeros(len(texts))]
        grams, row = grams_of(texts)
        keys = np.sort(row.astype(np.int64) << 22 | grams)
        at = np.flatnonzero(np.diff(keys, prepend=-1))
        rarity = (1 << 21) - 1 - np.minimum(np.diff(at, append=len(keys)), (1 << 21) - 1)
        row, grams = keys[at] >> 22, keys[at] & (1 << 22) - 1
        ranked = np.sort(row << 43 | rarity << 22 | grams)
        place = np.arange(len(row)) - np.searchsorted(row, np.arange(len(texts) + 1))[row]
        top = place < size
        row, place, grams = row[top], place[top], (ranked & (1 << 22) - 1)[top]
        column = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        column[known[column] != grams] = len(known)
        distance = np.array([np.bincount(row, np.abs(p[column] - place), len(texts)) for p in places])
        best = distance.argmin(0)
        most = np.maximum(np.bincount(row, minlength=len(texts)), 1) * size
        score = np.where(letters, 1 - distance.min(0) / most, 0)
        return [names.take(pa.array(np.where(letters, best, len(langs)))), np.clip(score, 0, 1)]

    return add_columns(docs, predict, "lang_pred string, score double", keep=keep, most=PIECE_BYTES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with profiles learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    found = identify_language(docs.select("doc_id", "text"), learn_profiles(docs.where(~held_out)), keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
