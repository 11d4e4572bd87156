"""Benchmark contamination by a prefix-filtered join of word windows.

Every window of ten consecutive benchmark words is a set of three-word shingles.
A document that holds the window holds all of them, so one necessary shingle is
enough to look the window up, and the one that is rarest in the documents gives
the fewest candidates.  The documents are read once to count the benchmark's
shingles and once to find the chosen ones; a bitmap of fixed size, sent to the
workers, drops nearly all other shingles before anything is shuffled.
Candidates join the windows on the shingle.  Its place must leave room for the
window on both sides, and the words around it must equal the window's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import materialize
from .text import FOLD, add_columns, pieces, run_hashes, span_hashes, utf8, word_spans

WINDOW, SHINGLE = 10, 3
#: The bitmap has 2 ** 25 bits (4 MB) at any size of the benchmark; the fuller it is, the more candidates reach the join.
BITS = 25
SPAN = "struct<start:int,end:int>"


class Words:
    """The words of a batch of texts."""

    def __init__(self, texts: pa.Array):
        data, bounds = utf8(texts)
        self.starts, self.ends, self.counts = word_spans(data, bounds)
        self.codes = FOLD[data]
        self.hashes = span_hashes(self.codes, self.starts, self.ends)
        self.last = np.repeat(np.cumsum(self.counts), self.counts)
        self.first = self.last - np.repeat(self.counts, self.counts)

    def shingles(self, size: int) -> np.ndarray:
        """The hash of the `size` words from each word on; 0 where the text ends before."""
        whole = self.last - np.arange(len(self.last)) >= size
        return np.where(whole, run_hashes(self.hashes, size), np.uint64(0)).astype(np.int64)

    def slice(self, start: int, end: int) -> list[str]:
        """Words `start` to `end` of the batch."""
        stretch = self.codes[self.starts[start]:self.ends[end - 1]].tobytes()
        return [w.decode() for w in stretch.split(b"\0") if w]


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, start, words, shingle, place): each window of each item with every shingle in it and the number of
    words before that.  Items of fewer words are one window, and windows of fewer than three words one shingle."""

    def cut(batches):
        for batch in pieces(batches, "text"):
            words, rows = Words(batch.column("text")), []
            hashes = {size: words.shingles(size) for size in range(1, SHINGLE + 1)}
            ends = np.cumsum(words.counts)
            for item, n, end in zip(batch.column("item_id").to_pylist(), words.counts, ends):
                length, size = min(window, n), min(SHINGLE, n)
                for start in range(end - n, end - length + 1 if n else 0):
                    text = words.slice(start, start + length)
                    rows += [(item, start - end + n, text, hashes[size][start + k], k) for k in range(length - size + 1)]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [batch.column("item_id").type, pa.int32(), pa.list_(pa.string()), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["item_id", "start", "words", "shingle", "place"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(
        cut, f"item_id {kind}, start int, words array<string>, shingle long, place int")


def bitmap(shingles: DataFrame) -> np.ndarray:
    """A bit for the low bits of each value of the column shingle, as 64-bit numbers."""
    bit = F.col("shingle").bitwiseAND((1 << BITS) - 1)
    one = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    rows = shingles.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(one).alias("bits")).collect()
    bits = np.zeros(1 << BITS - 6, np.int64)
    for row in rows:
        bits[row["at"]] = row["bits"]
    return bits


def marked(bits: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Where the shingles are that the bitmap holds."""
    low = shingles & (1 << BITS) - 1
    return np.flatnonzero((bits[low >> 6] >> (low & 63) & 1).astype(bool) & (shingles != 0))


def shingle_counts(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(shingle, n): how often the windows' shingles occur in all documents, and a few others."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(windows))

    def count(batches):
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            hashes = [words.shingles(size) for size in range(1, SHINGLE + 1)]
            found, n = np.unique(np.concatenate([h[marked(shared.value, h)] for h in hashes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def find_shingles(docs: DataFrame, prefixes: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_key, n_words, found): where the prefixes' shingles are in each document, with up to a window's
    words on either side."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(prefixes))

    def find(texts: pa.Array) -> list[pa.Array]:
        words, rows = Words(texts), []
        for size in range(1, SHINGLE + 1):
            hashes = words.shingles(size)
            for at in marked(shared.value, hashes):
                start, end = max(words.first[at], at - window + size), min(words.last[at], at + window)
                rows.append((at, hashes[at], at - words.first[at], at - start, words.slice(start, end)))
        rows.sort(key=lambda row: row[0])
        counts = np.diff(np.searchsorted([row[0] for row in rows], np.concatenate([[0], np.cumsum(words.counts)])))
        columns = list(zip(*rows))[1:] or [[]] * 4
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string())]
        found = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["shingle", "at", "before", "around"])
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        return [pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(offsets, found)]

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return add_columns(keyed, find, "n_words long, found array<struct<shingle:long,at:int,before:int,around:array<string>>>",
                       keep=["doc_id", "text_key"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_key, n_words, spans, items) for every row of `docs` (doc_id, text): the stretches of words that are
    a window of `benchmark` (item_id, text), and the items those come from, each once.

    Null and empty texts have no words, and items without words no window.  Items without an id count for spans but
    are not listed.  text_key is a hash of the text, which tells rows apart that repeat a doc_id."""
    windows = materialize(item_windows(benchmark, window))
    counted = windows.join(shingle_counts(docs, windows), "shingle", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("rarest")
    prefixes = materialize(counted.groupBy("item_id", "words").agg(rarest).select("item_id", "words", "rarest.shingle", "rarest.place"))
    rows = materialize(find_shingles(docs, prefixes, window))
    start, length = F.col("at") - F.col("place"), F.size("words")
    fits = (start >= 0) & (start + length <= F.col("n_words")) & (F.col("before") >= F.col("place"))
    same = F.slice("around", F.when(fits, F.col("before") - F.col("place") + 1).otherwise(1), length) == F.col("words")
    hits = rows.select("doc_id", "text_key", "n_words", F.inline("found")).join(prefixes, "shingle").where(fits & same)
    by_row = hits.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.array_sort(F.collect_set(F.struct(start.alias("start"), (start + length).alias("end")))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    same_row = rows["doc_id"].eqNullSafe(by_row["_id"]) & (rows["text_key"] == by_row["_key"])
    item = benchmark.schema["item_id"].dataType.simpleString()
    return rows.join(by_row, same_row, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"),
        F.coalesce("items", F.array().cast(f"array<{item}>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of `docs`, with all their columns, that hold no window of the benchmark."""
    hit = find_contamination(docs, benchmark, window).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(docs["text"]) == hit["_key"]), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, those inside benchmark windows, and the number and digest of the items they come from."""
    found = find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    # Spans overlap: count each word once, going through them in order.
    n_hit = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, s: F.struct(F.greatest(done["end"], s["end"]).alias("end"),
                                 (done["n"] + s["end"] - F.least(s["end"], F.greatest(done["end"], s["start"]))).alias("n")),
        lambda done: done["n"].cast("long"))
    items = F.sort_array(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
