"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a 400-byte string that also starts anywhere else goes.

A string is filed under the smallest hash of the 48-byte runs inside it, so equal
strings have equal keys, and neighbouring strings mostly share one.  The documents
are read once to count the runs that give keys; a key given once cannot repeat.
Only stretches under the other keys are shuffled, to the task of their key.

There the stretches arrive in batches.  Each batch gets an array of the suffixes that
start in it, sorted by a fingerprint of their first 400 bytes, which is as far as a match has to reach.
The array is merge-scanned against the levels of the index for matches, and then
becomes a level itself; levels of like size merge, so there are only about log(n)
of them.  A level holds each string once, however many copies a group has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .contamination import bitmap, marked
from .text import BYTE_VALUES, pieces, utf8

LENGTH, RUN = 400, 48
#: One shuffle partition for each so many bytes of documents.
PARTITION_BYTES = 16 << 20


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash from two."""
    both = left * np.uint64(0x9E3779B97F4A7C15) + right
    both ^= both >> np.uint64(29)
    both *= np.uint64(0xD6E8FEB86659FD93)
    both ^= both >> np.uint64(32)
    return both


def over(values: np.ndarray, width: int, combine) -> np.ndarray:
    """`combine` over the `width` values from each place on, by doubling.  Places with fewer values left have none."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = combine(values[:len(values) - step], values[step:]), done + step
    return values


class Keys:
    """The strings of LENGTH bytes of a batch of texts: where they start, and their keys."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.size = max(0, len(data) - LENGTH + 1)
        self.keys = np.zeros(self.size, np.uint64)
        if not self.size:
            return
        self.runs = over(BYTE_VALUES[data], RUN, joined) | np.uint64(1)
        ends = np.repeat(bounds[1:], np.diff(bounds))[:self.size]
        whole = np.arange(self.size) + LENGTH <= ends
        self.keys = np.where(whole, over(self.runs, LENGTH - RUN + 1, np.minimum), np.uint64(0))

    def givers(self) -> np.ndarray:
        """The hashes of all runs that are the smallest of some string, once for each place."""
        if not self.size:
            return np.zeros(0, np.int64)
        padding = np.zeros(LENGTH - RUN, np.uint64)
        most = over(np.concatenate([padding, self.keys, padding]), LENGTH - RUN + 1, np.maximum)
        return self.runs[self.runs == most].astype(np.int64)


def repeated_keys(docs: DataFrame) -> DataFrame:
    """(shingle): the keys given by more than one place of all documents."""

    def count(batches):
        for batch in pieces(batches, "text"):
            found, n = np.unique(Keys(*utf8(batch.column("text"))).givers(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["shingle", "n"])

    counts = docs.select("text").mapInArrow(count, "shingle long, n long")
    return counts.groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1").select("shingle")


def stretches(docs: DataFrame) -> DataFrame:
    """(key, doc_id, text_key, start, bytes): neighbouring strings of a document that share a key that may repeat."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(repeated_keys(docs)))
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def cut(batches):
        for batch in pieces(batches, "text"):
            data, bounds = utf8(batch.column("text"))
            keys = Keys(data, bounds).keys.astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[:len(keys)]
            firsts = np.flatnonzero(np.diff(keys, prepend=0) | np.diff(row, prepend=-1))
            ends = np.append(firsts[1:], len(keys))
            chosen = marked(shared.value, keys[firsts])
            firsts, ends = firsts[chosen], ends[chosen]
            rows = pa.array(row[firsts])
            texts = [data[a:b + LENGTH - 1].tobytes() for a, b in zip(firsts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[firsts]), batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                 pa.array(firsts - bounds[row[firsts]]), pa.array(texts, pa.binary())], names=["key", "doc_id", "text_key", "start", "bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(cut, f"key long, doc_id {kind}, text_key long, start long, bytes binary")


class SuffixIndex:
    """Levels of sorted suffix fingerprints, each with where the first of its copies starts."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, prints: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Take in a batch.  Returns the places, new and old, of strings found to repeat; an old one may come again."""
        order = np.argsort(prints, kind="stable")
        prints, places = prints[order], places[order]
        same = prints[1:] == prints[:-1]
        repeats = np.concatenate([[False], same]) | np.concatenate([same, [False]])[:len(prints)]
        found, fresh = [], np.concatenate([[True], ~same])[:len(prints)]
        for level, owners in self.levels:
            at = np.minimum(np.searchsorted(level, prints), len(level) - 1)
            match = level[at] == prints
            repeats |= match
            fresh &= ~match
            found.append(np.unique(owners[at[match]]))
        found.append(places[repeats])
        if fresh.any():
            self.levels.append((prints[fresh], places[fresh]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (a, b), (c, d) = self.levels.pop(), self.levels.pop()
            order = np.argsort(both := np.concatenate([a, c]), kind="stable")  # merges two sorted runs
            self.levels.append((both[order], np.concatenate([b, d])[order]))
        return np.unique(np.concatenate(found))


def repeated_spans(docs: DataFrame, partitions: int) -> DataFrame:
    """(doc_id, text_key, start, end): stretches of bytes to remove; they may overlap or come twice."""
    parts = stretches(docs).repartition(partitions, "key")

    def match(batches):
        index, owners, rows = SuffixIndex(), [], 0
        for batch in pieces(batches, "bytes", 2 << 20):
            data, bounds = utf8(batch.column("bytes"))
            prints = over(BYTE_VALUES[data], LENGTH, joined)
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[:len(prints)]
            whole = np.flatnonzero(np.arange(len(prints)) + LENGTH <= bounds[1:][row])
            # A place is the number of the stretch, and how far into it the string starts.
            places = (row[whole] + rows) << 32 | whole - bounds[row[whole]]
            owners.append(batch.select(["doc_id", "text_key", "start"]))
            rows += batch.num_rows
            found = index.add(prints[whole], places)
            if not len(found):
                continue
            firsts = np.flatnonzero(np.diff(found, prepend=-2) != 1)
            lasts = np.append(firsts[1:], len(found)) - 1
            named = pa.Table.from_batches(owners).take(pa.array(found[firsts] >> 32)).combine_chunks()
            starts = named["start"].to_numpy() + (found[firsts] & 0xFFFFFFFF)
            spans = pa.table({"doc_id": named["doc_id"], "text_key": named["text_key"], "start": pa.array(starts),
                              "end": pa.array(starts + found[lasts] - found[firsts] + LENGTH)})
            yield from spans.to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return parts.select("doc_id", "text_key", "start", "bytes").mapInArrow(match, f"doc_id {kind}, text_key long, start long, end long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of `docs` (doc_id, text): kept is the text's UTF-8 bytes without
    those in strings of LENGTH bytes that start anywhere else too, and n_spans the number of removed runs.

    Null counts as empty; texts of fewer bytes stay whole.  Rows that repeat a whole text repeat all its strings."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spans = repeated_spans(docs, size // PARTITION_BYTES + 1)
    by_row = spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("_text_key"))
    placed = keyed.join(by_row, keyed["doc_id"].eqNullSafe(by_row["_id"]) & (keyed["_text_key"] == by_row["_key"]), "left")

    def remove(batches):
        for batch in pieces(batches, "text"):
            data, bounds = utf8(batch.column("text"))
            rows = []
            for first, end, spans in zip(bounds, bounds[1:], batch.column("spans").to_pylist()):
                kept, at, removed, runs = [], 0, 0, 0
                for span in spans or ():
                    if span["start"] > at or not runs:
                        kept.append(data[first + at:first + span["start"]].tobytes())
                        runs, at = runs + 1, span["start"]
                    removed += max(0, span["end"] - at)
                    at = max(at, span["end"])
                kept.append(data[first + at:end].tobytes())
                rows.append((end - first, removed, runs, b"".join(kept)))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages, as a digest."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
