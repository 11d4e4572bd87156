"""Token ids of a whole corpus as packed files, in the order of the document ids.

The files hold patched frame-of-reference blocks.  A block is a run of ids, less
their minimum, packed at the width that most of them fit in; of the few wider
ones the upper bits stand in a list of exceptions after the packed part.  One row
of the files is a segment: whole documents, the blocks of their ids, and the byte
at which each block starts, so a stretch of ids is read without its neighbours.

    segments/  part, before, doc_ids, sizes, starts, data
    parts/     part, first: the position in the corpus of the part's first id

Spark's own writer puts the files in place, so a task that is lost or runs twice
leaves nothing half-written, on any storage that Spark can write to.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.storage import work_dir
from .text import pieces, stretches
from .tokens import read_tokenizer

#: Ids in a block, the share of them that the packed width holds, and the ids after which a segment ends.
BLOCK, COVERED, SEGMENT = 4096, 0.98, 1 << 18
#: Text encoded at once, runs that a task remembers before it starts afresh, and what stands between runs encoded together.
PIECE_BYTES, MOST_KNOWN, MARK = 4 << 20, 600_000, "\x01"
#: Minimum, number of ids, number of exceptions, width in bits.
HEAD = "<IHHB"
SEGMENTS = "part int, before long, n_ids long, doc_ids array<long>, sizes array<long>, starts array<long>, data binary"


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most `BLOCK` unsigned 32-bit ids, but at least one."""
    low = ids.min()
    rest = ids - low
    place = int(COVERED * (len(ids) - 1))
    width = int(np.partition(rest, place)[place]).bit_length()
    upper = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    late = np.flatnonzero(upper)
    bits = (rest[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    packed = np.packbits(bits.astype(np.uint8), bitorder="little")
    return b"".join([struct.pack(HEAD, low, len(ids), len(late), width), packed.tobytes(),
                     late.astype("<u2").tobytes(), upper[late].astype("<u4").tobytes()])


def unpack_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte `at`."""
    low, size, n_late, width = struct.unpack_from(HEAD, data, at)
    at += struct.calcsize(HEAD)
    n_packed = (size * width + 7) // 8
    bits = np.zeros((size, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, n_packed, at), count=size * width,
                                    bitorder="little").reshape(size, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    if n_late:
        late = np.frombuffer(data, "<u2", n_late, at + n_packed)
        ids[late] |= np.frombuffer(data, "<u4", n_late, at + n_packed + 2 * n_late) << np.uint32(width)
    return ids + np.uint32(low)


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """The first byte of each block of `ids`, and the blocks."""
    blocks = [pack_block(ids[k:k + BLOCK]) for k in range(0, len(ids), BLOCK)]
    ends = np.cumsum([0, *map(len, blocks)])
    return ends[:-1].tolist(), b"".join(blocks)


def unpack(starts: list[int], data: bytes, first: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from place `first` up to `end` of a segment; only the blocks that hold them are unpacked."""
    found = [unpack_block(data, at) for at in starts[first // BLOCK:None if end is None else -(-end // BLOCK)]]
    whole = np.concatenate(found) if found else np.zeros(0, np.uint32)
    skipped = first - first % BLOCK
    return whole[first - skipped:None if end is None else end - skipped]


class WordEncoder:
    """Token ids of texts under a tokenizer that drops white space, so that each run between it is encoded alone and,
    while it is remembered, once."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core a task
        self.model = Tokenizer.from_str(tokenizer)
        self.model.no_truncation()
        self.model.no_padding()
        self.places: dict[str, int] = {}
        self.known = pa.array([], pa.list_(pa.uint32()))

    def learn(self, runs: list[str]) -> None:
        """Remember the ids of new runs.  Many are encoded as one text, with a mark between them."""
        mark = self.model.encode(MARK, add_special_tokens=False).ids
        alone = [run for run in runs if MARK in run or len(mark) != 1]
        joined = [run for run in runs if MARK not in run] if len(mark) == 1 else []
        texts = [f" {MARK} ".join([*joined[k:k + 20], ""]) for k in range(0, len(joined), 20)]
        coded = [np.array(c.ids, np.uint32) for c in self.model.encode_batch_fast(texts + alone, add_special_tokens=False)]
        lists = [pa.array([ids], pa.list_(pa.uint32())) for ids in coded[len(texts):]]
        if texts:
            ids = np.concatenate(coded[:len(texts)])
            ends = np.flatnonzero(ids == mark[0])
            offsets = np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int32)
            lists.insert(0, pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.delete(ids, ends))))
        self.places.update(zip(joined + alone, range(len(self.known), len(self.known) + len(runs))))
        self.known = pa.concat_arrays([self.known, *lists])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has."""
        found = []
        for part in stretches(texts):
            split = pc.ascii_split_whitespace(part)
            coded = pc.list_flatten(split).dictionary_encode()
            runs = coded.dictionary.to_pylist()
            if len(self.places) > MOST_KNOWN:
                self.places, self.known = {}, self.known[:0]
            self.learn([run for run in runs if run not in self.places])
            places = np.fromiter(map(self.places.__getitem__, runs), np.int64, len(runs))
            ids = self.known.take(pa.array(places[coded.indices.to_numpy()]))
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
            found.append((ids.flatten().to_numpy(), np.diff(ends[split.offsets.to_numpy() - split.offsets[0].as_py()])))
        if len(found) == 1:
            return found[0]
        return np.concatenate([ids for ids, _ in found]), np.array([sum(n.sum() for _, n in found)])


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int | None = 1) -> None:
    """Write the token ids of every text of `docs` (doc_id, text) to the new folder `path`.

    `tokenizer` is the text of a tokenizer file that drops white space and `end_id` is put after each document.
    Documents stand in ascending order of doc_id, null first, and rows of equal ids by their text.  Null and empty texts
    have no ids of their own; other columns are not written."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    after = np.array([] if end_id is None else [end_id], np.uint32)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, encoder = TaskContext.get().partitionId(), 0, None
        doc_ids, sizes, held = [], [], []

        def segment() -> pa.RecordBatch:
            nonlocal before
            ids = np.concatenate(held)
            starts, data = pack(ids)
            row = dict(part=part, before=before, n_ids=len(ids), doc_ids=doc_ids[:], sizes=sizes[:], starts=starts, data=data)
            before += len(ids)
            for filled in (doc_ids, sizes, held):
                filled.clear()
            return pa.RecordBatch.from_pylist([row], schema=kinds)

        kinds = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                           *((name, pa.list_(pa.int64())) for name in ("doc_ids", "sizes", "starts")), ("data", pa.binary())])
        n_held = 0
        for batch in pieces(batches, "text", PIECE_BYTES):
            encoder = encoder or WordEncoder(shared.value)
            ids, counts = encoder.encode(batch.column("text"))
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), np.split(ids, np.cumsum(counts)[:-1])):
                held += [own, after]
                doc_ids.append(doc_id)
                sizes.append(len(own) + len(after))
                n_held += sizes[-1]
                if n_held >= SEGMENT:
                    yield segment()
                    n_held = 0
        if doc_ids:
            yield segment()

    ordered.mapInArrow(segments, SEGMENTS).write.parquet(f"{path}/segments")
    spark = docs.sparkSession
    sizes = spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    firsts = np.cumsum([0, *(row.n for row in sizes)]).tolist()  # a number for each part that was written
    index = spark.createDataFrame([(row.part, first) for row, first in zip(sizes, firsts)], "part int, first long")
    index.coalesce(1).write.parquet(f"{path}/parts")


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The segments with start, the position in the corpus of their first id."""
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    return spark.read.parquet(f"{path}/segments").join(parts, "part").withColumn("start", F.col("first") + F.col("before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start, the number of ids before its own, and ids, as little-endian unsigned
    32-bit integers end to end."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["starts"], row["data"]).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends[:-1]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    names=["doc_id", "start", "ids"])

    columns = _placed(spark, path).select("start", "doc_ids", "sizes", "starts", "data")
    return columns.mapInArrow(documents, "doc_id long, start long, ids binary")


def read_ids(spark: SparkSession, path: str, first: int, count: int) -> np.ndarray:
    """`count` ids of the corpus from position `first` on, across documents: a training sample.  Fewer where the corpus ends."""
    wanted = _placed(spark, path).where((F.col("start") < first + count) & (F.col("start") + F.col("n_ids") > first))
    rows = wanted.select("start", "n_ids", "starts", "data").orderBy("start").collect()
    found = [unpack(r.starts, bytes(r.data), max(first - r.start, 0), min(first + count - r.start, r.n_ids)) for r in rows]
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the packed files of the whole corpus."""
    tokenizer = read_tokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = path or work_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
