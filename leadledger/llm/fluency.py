"""Language-model scores from a log-frequency Bloom filter.

The filter holds a bigram once for each level of its quantised count, 1, 2, 4, ...:
a reader probes level after level until one is missing and so learns the count to a factor of
two.  Its size follows the corpus, so it is broadcast in rounds of bounded size, and each
round reads the counts of the bigrams in its part of the filter.

The corpus is coded once: a piece is a run of documents as numbers into a list of
its distinct tokens.  All further steps work on pieces.  Counts are
summed by ranges of token hashes, so a frequent token costs one entry a piece and
never gathers its documents in one task.

Tokens are known by 64-bit hashes.  Runs of characters other than ASCII white
space are words, with A-Z lower-cased, and every text has one end token after its words.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import materialize
from .text import in_fold, mix, pieces, span_hashes, utf8

PIECE_BYTES = 8 << 20
#: A range of hashes for each so many bytes of text.
RANGE_BYTES = 16 << 20
#: Bits for each stored level of a bigram, probes for each, and the most bits that are broadcast at once (128 MB).
LEVEL_BITS, PROBES, MOST_BITS = 8, 4, 1 << 30
#: Contexts seen much less often than this rely on single tokens.
TRUSTED = 100
END = np.uint64(0x5851F42D4C957F2D)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
LOWER[[0x20, *range(0x09, 0x0E)]] = 0
#: Zero separates words here, so the character NUL is written as a byte that no UTF-8 text holds.
LOWER[0] = 0xFF


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each with its end token, and the number in each text."""
    data, bounds = utf8(texts)
    codes = np.zeros(len(data) + len(texts), np.uint8)  # a separator after each text
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    codes[np.arange(len(data)) + row] = LOWER[data]
    inside = np.concatenate([[False], codes != 0])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    words = np.diff(np.searchsorted(starts, bounds + np.arange(len(texts) + 1)))
    tokens = np.full(len(starts) + len(texts), END)
    tokens[np.arange(len(starts)) + np.repeat(np.arange(len(texts)), words)] = span_hashes(codes, starts, ends)
    return tokens, words + 1


def packed(values: np.ndarray) -> bytes:
    """The values, compressed: checkpoints keep binary columns as they are."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The values that `packed` compressed."""
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd"), kind)


def code_corpus(docs: DataFrame) -> DataFrame:
    """Pieces of `docs` (doc_id, text, learn): (piece, docs: the ids, sizes, learn, words, numbers, counts).  `words` are
    sorted distinct token hashes, `numbers` the tokens as places in them, and `counts` how often each occurs in rows to learn from; the last two are packed."""
    ids = docs.schema["doc_id"].dataType.simpleString()

    def code(batches):
        partition = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(pieces(batches, "text", PIECE_BYTES)):
            tokens, sizes = tokens_of(batch.column("text"))
            words, numbers = np.unique(tokens, return_inverse=True)
            learn = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), sizes)
            counts = np.bincount(numbers[learn], minlength=len(words))
            row = [partition + k, batch.column("doc_id").to_pylist(), sizes.tolist(), batch.column("learn").to_pylist(),
                   words.tobytes(), packed(numbers.astype(np.int32)), packed(counts.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, [pa.int64(), pa.list_(batch.column("doc_id").type), pa.list_(pa.int32()),
                                                        pa.list_(pa.bool_()), pa.binary(), pa.binary(), pa.binary()])],
                names=["piece", "docs", "sizes", "learn", "words", "numbers", "counts"])

    return docs.select("doc_id", "text", "learn").mapInArrow(
        code, f"piece long, docs array<{ids}>, sizes array<int>, learn array<boolean>, words binary, numbers binary, counts binary")


def in_ranges(hashes: np.ndarray, ranges: int) -> list[slice]:
    """Sorted hashes by `ranges` equal ranges of their high 32 bits."""
    edges = np.searchsorted(hashes >> np.uint64(32), np.array([-(-(k << 32) // ranges) for k in range(ranges + 1)], np.uint64))
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def parts(coded: DataFrame, ranges: int, bigrams: bool) -> DataFrame:
    """(at, piece, hashes, counts): the pieces' distinct tokens, or the bigrams to learn from, by range.  Bigrams keep the
    low 32 bits of their hashes, enough for a filter."""

    def split(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = np.frombuffer(row["words"], np.uint64), unpacked(row["counts"], np.int32)
                if bigrams:
                    pairs = pair_hashes(words[unpacked(row["numbers"], np.int32)], np.array(row["sizes"]))
                    words, counts = np.unique(pairs[np.repeat(row["learn"], row["sizes"])], return_counts=True)
                    counts = counts.astype(np.int32)
                found = [(k, part) for k, part in enumerate(in_ranges(words, ranges)) if part.stop > part.start]
                if bigrams:
                    words = words.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in found], pa.int32()), pa.array([row["piece"]] * len(found), pa.int64()),
                     pa.array([words[p].tobytes() for _, p in found], pa.binary()),
                     pa.array([counts[p].tobytes() for _, p in found], pa.binary())], names=["at", "piece", "hashes", "counts"])

    return coded.mapInArrow(split, "at int, piece long, hashes binary, counts binary")


def pair_hashes(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; the first of a text follows an end token."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)[:len(tokens)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = END
    return mix(mix(before) + tokens)


def merged(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of a range, their total counts, and the place of each entry of the parts among them."""
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), kind)
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32)
    distinct, place = np.unique(hashes, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64), place


def total_counts(word_parts: DataFrame) -> DataFrame:
    """(at, piece, totals, tokens, types, once): for each part the whole corpus's count of each of its tokens, packed.  One row of each
    range also has the range's sums: tokens, distinct tokens, and those seen once."""

    def total(table: pa.Table) -> pa.Table:
        _, counts, place = merged(table, np.uint64)
        ends = np.cumsum([len(h) // 8 for h in table["hashes"].to_pylist()])
        totals = [packed(part) for part in np.split(counts[place], ends[:-1])]
        sums = [int(counts.sum()), int((counts > 0).sum()), int((counts == 1).sum())]
        return pa.table({"at": table["at"], "piece": table["piece"], "totals": pa.array(totals, pa.binary())} | {
            name: pa.array([n] + [0] * (len(table) - 1), pa.int64()) for name, n in zip(("tokens", "types", "once"), sums)})

    return word_parts.groupBy("at").applyInArrow(total, "at int, piece long, totals binary, tokens long, types long, once long")


def probes_of(hashes: np.ndarray, level: int, bits: int | np.ndarray) -> list[np.ndarray]:
    """The places, in a segment of `bits` bits, that hold each bigram at a level."""
    mixed = mix(hashes.astype(np.uint64) + np.uint64(level << 32))
    one, two = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    return [((one + np.uint64(k) * two) % np.asarray(bits, np.uint64)).astype(np.int64) for k in range(PROBES)]


def filter_segments(bigram_parts: DataFrame) -> DataFrame:
    """(at, bits, once): the filter's segment for each range, and the number of bigrams seen once."""

    def build(table: pa.Table) -> pa.Table:
        distinct, counts, _ = merged(table, np.uint32)
        levels = np.floor(np.log2(np.maximum(counts, 1))).astype(int) + 1
        size = int(max(64, levels.sum() * LEVEL_BITS)) + 7 & ~7
        bits = np.zeros(size, bool)
        for level in range(1, levels.max(initial=0) + 1):
            for probe in probes_of(distinct[levels >= level], level, size):
                bits[probe] = True
        return pa.table({"at": table["at"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
                         "once": pa.array([int((counts == 1).sum())], pa.int64())})

    return bigram_parts.groupBy("at").applyInArrow(build, "at int, bits binary, once long")


def ranges_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each hash, as `in_ranges` has it."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


class CountFilter:
    """Reads the levels of quantised bigram counts from the segments of the ranges from `first` to before `last`."""

    def __init__(self, segments: dict[int, bytes], first: int, last: int, ranges: int):
        self.first, self.last, self.ranges = first, last, ranges
        held = [segments.get(k, b"\0" * 8) for k in range(first, last)]
        self.sizes = np.array([8 * len(bits) for bits in held], np.uint64)
        self.firsts = (np.cumsum(self.sizes) - self.sizes).astype(np.int64)
        self.bits = np.frombuffer(b"".join(held), np.uint8)

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """The level of each bigram that is in these ranges, in order; 0 for a missing one."""
        at = ranges_of(hashes, self.ranges)
        here = (at >= self.first) & (at < self.last)
        at, low = at[here] - self.first, hashes[here].astype(np.uint32)
        levels, going = np.zeros(len(low), np.uint8), np.arange(len(low))
        while len(going):
            level = int(levels[going[0]]) + 1
            held = np.ones(len(going), bool)
            for probe in probes_of(low[going], level, self.sizes[at[going]]):
                probe = probe + self.firsts[at[going]]
                held &= (self.bits[probe >> 3] >> (7 - (probe & 7)) & 1).astype(bool)
            going = going[held]
            levels[going] = level
        return levels


def round_edges(sizes: dict[int, int], ranges: int) -> list[int]:
    """The first range of each round, and `ranges` at the end.  sizes: the bits of each range's segment."""
    edges, total = [0], 0
    for at in sorted(sizes):
        if total and total + sizes[at] > MOST_BITS:
            edges.append(at)
            total = 0
        total += sizes[at]
    return [*edges, ranges]


def bigram_levels(coded: DataFrame, segments: DataFrame, edges: list[int]) -> DataFrame:
    """(piece, first, levels) for each piece and round: the levels of its bigrams in the round's ranges, a byte each, packed."""
    context, done = coded.sparkSession.sparkContext, []
    for first, last in zip(edges, edges[1:]):
        rows = segments.where(F.col("at").between(first, last - 1)).select("at", "bits").collect()
        shared = context.broadcast(({row["at"]: bytes(row["bits"]) for row in rows}, first, last, edges[-1]))
        del rows

        def read(batches, shared=shared, first=first):
            bigrams = CountFilter(*shared.value)
            for batch in batches:
                for row in batch.to_pylist():
                    tokens = np.frombuffer(row["words"], np.uint64)[unpacked(row["numbers"], np.int32)]
                    levels = bigrams.levels(pair_hashes(tokens, np.array(row["sizes"])))
                    yield pa.RecordBatch.from_arrays([pa.array([row["piece"]], pa.int64()), pa.array([first], pa.int64()),
                                                      pa.array([packed(levels)], pa.binary())], names=["piece", "first", "levels"])

        done.append(materialize(coded.select("piece", "sizes", "words", "numbers").mapInArrow(read, "piece long, first long, levels binary")))
        shared.destroy()
    return reduce(DataFrame.union, done)


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs` (doc_id, text, learn), scored by a
    model of the rows where learn is true.  Both scores are log10 probabilities of the whole text with its end.

    base_score takes each token alone, with one added to every count.  score interpolates the bigram's share of its
    first token's count, read from the filter, with the share of the token alone; tokens that were never seen
    share the part of tokens seen once.  Null and empty texts are the end token only.  Where no row is to learn from, every
    token is unknown and both scores are 0."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    coded = materialize(code_corpus(docs))
    totals = materialize(total_counts(parts(coded, ranges, bigrams=False)))
    tokens, types, once = totals.agg(F.sum("tokens"), F.sum("types"), F.sum("once")).first()
    segments = materialize(filter_segments(parts(coded, ranges, bigrams=True)))
    sums = segments.select("at", (8 * F.octet_length("bits")).alias("size"), "once").collect()
    pairs_once = sum(row["once"] for row in sums)
    edges = round_edges({row["at"]: row["size"] for row in sums}, ranges)
    levels = bigram_levels(coded, segments, edges)
    tokens, types, once = tokens or 0, types or 0, once or 0
    new, new_pair = (once + 1) / (tokens + 2), (pairs_once + 1) / (tokens + 2)

    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                known = np.concatenate([unpacked(part["totals"], np.int64) for part in row["parts"]])
                numbers, sizes = unpacked(row["numbers"], np.int32), np.array(row["sizes"])
                text = np.repeat(np.arange(len(sizes)), sizes)
                count = known[numbers]
                base = np.log10((count + 1) / (tokens + types + 1))
                alone = np.where(count > 0, (1 - new) * count / max(tokens, 1), new if tokens else 1)
                hashes = np.frombuffer(row["words"], np.uint64)
                end = np.searchsorted(hashes, END)
                before = np.concatenate([[end], numbers[:-1]])
                before[np.cumsum(sizes) - sizes] = end
                context = known[before]
                at, level = ranges_of(pair_hashes(hashes[numbers], sizes), ranges), np.zeros(len(numbers))
                for part, last in zip(row["levels"], edges[1:]):
                    level[(at >= part["first"]) & (at < last)] = unpacked(part["levels"], np.uint8)
                middle = np.where(level > 0, 2.0 ** (level - 1) * np.where(level > 1, 1.4, 1), 0)  # of the counts of a level
                pair = np.minimum(middle, np.minimum(count, context))
                trust = (1 - new_pair) * context / (context + TRUSTED)
                both = np.log10(trust * pair / np.maximum(context, 1) + (1 - trust) * alone)
                sums = [np.bincount(text, x, len(sizes)) for x in (count > 0, base, both)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["docs"], batch.column("docs").type.value_type), pa.array(sizes, pa.int64()), pa.array(sums[0].astype(np.int64)),
                     pa.array([tokens] * len(sizes), pa.int64()), pa.array(sums[1]), pa.array(sums[2])],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = totals.groupBy("piece").agg(F.array_sort(F.collect_list(F.struct("at", "totals"))).alias("parts"))
    counted = levels.groupBy("piece").agg(F.array_sort(F.collect_list(F.struct("first", "levels"))).alias("levels"))
    ids = docs.schema["doc_id"].dataType.simpleString()
    return coded.select("piece", "docs", "sizes", "words", "numbers").join(answers, "piece").join(counted, "piece").mapInArrow(
        score, f"doc_id {ids}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, with a model of six sevenths of them."""
    held_out = in_fold(F.col("doc_id"), 7, 2)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("learn"))
    return score_texts(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
