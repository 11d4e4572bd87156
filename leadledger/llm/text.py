"""Texts as arrays: Arrow batches of bounded size, words and shingles as 64-bit hashes.

A word is a longest run of ASCII letters, digits and non-ASCII characters, with
A-Z lower-cased.  Words never cross texts.  Null texts count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 20

#: Word bytes, with A-Z folded to a-z; 0 for bytes that separate words.
FOLD = np.zeros(256, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    FOLD[_first:_last + 1] = np.arange(_first, _last + 1)
FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible finaliser)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
STEP = np.uint64(0xA0761D6478BD642F)


def in_fold(doc_id: Column, parts: int, part: int) -> Column:
    """Whether crc32 of the id, written as text, leaves `part` when divided by `parts`.  A null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == part


def pieces(batches: Iterable[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole rows with about `most` bytes of text; a longer text is a piece of its own.

    Arrow keeps freed memory for later.  It is given back after each batch, as a worker that waits for its next task would hold it."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end
        del batch
        pa.default_memory_pool().release_unused()


#: Long texts are worked through in stretches of about this size.
STRETCH_BYTES = 8 << 20


def stretches(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts as they are, null as empty, or a long one that stands alone in stretches that end before white space."""
    if len(texts) != 1 or (pc.binary_length(texts[0]).as_py() or 0) <= STRETCH_BYTES:
        yield pc.fill_null(texts, "")
    else:
        for stretch in re.finditer(rb"(?s).{1,%d}+[^ \t-\r]*+" % STRETCH_BYTES, texts[0].as_buffer()):
            yield pa.array([stretch.group()], pa.string())


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds of each text in them."""
    texts = pc.fill_null(texts, "" if not pa.types.is_binary(texts.type) else b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words of each text."""
    inside = FOLD[data] != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads, tails = bounds[:-1][bounds[:-1] < len(data)], bounds[1:][bounds[1:] > 0] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.diff(np.searchsorted(starts, bounds))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; spans are in order, not empty and do not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    at = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(at, sizes)
    codes = codes[place + np.repeat(starts, sizes)]
    values = BYTE_VALUES[codes] + place.astype(np.uint64) * STEP
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return mix(np.add.reduceat(values, at) + sizes.astype(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data, bounds = utf8(texts)
    starts, ends, counts = word_spans(data, bounds)
    return span_hashes(FOLD[data], starts, ends), counts


def run_hashes(words: np.ndarray, size: int, left: np.ndarray | None = None) -> np.ndarray:
    """The hash of the `size` words from each word on, or of as many as `left` says."""
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.full(len(words), size, np.uint64)
    for k in range(size):
        part = mix(padded[k:k + len(words)] + np.uint64(k + 1))
        total += part if left is None else np.where(left > k, part, np.uint64(0))
    return mix(total)


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, and how many each text has.  A text of fewer words, but
    not none, is one shingle."""
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(words))
    keep = left >= size
    keep[(ends - counts)[(counts > 0) & (counts < size)]] = True
    return run_hashes(words, size, left)[keep], np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))


def ragged(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list for each count, of the values in order."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def add_columns(docs: DataFrame, compute: Callable[..., list], added: str, text: str = "text",
                keep: list[str] | None = None, most: int = PIECE_BYTES) -> DataFrame:
    """`docs` with columns computed from its texts, batch by batch, within the tasks that read them.

    `compute(texts)` returns an array for each column named in `added` (a schema string).  `keep` lists the
    columns to carry along, by default all; one named like an added column gives way to it."""
    new = StructType.fromDDL(added)
    kept = [f for f in docs.schema if f.name not in new.names and (keep is None or f.name in keep)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, most):
            arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *arrays], names=[*names, *new.names])

    source = docs.select(*dict.fromkeys([*names, text]))
    return source.mapInArrow(run, StructType(kept + new.fields))
