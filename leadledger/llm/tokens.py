"""Byte-pair encoding and decoding over forced boundaries.

A byte pair that occurs inside no token of the vocabulary can never be merged,
so a cut between the two changes nothing.  Texts are cut at such pairs where
the second byte is ASCII white space: the tokenizer's own splitting pattern
also starts a new run there or stays inside one run of white space, so every
fragment can be encoded alone and the token ids joined in order.  Fragments are
short and repeat, so each distinct one of a batch is encoded once.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .text import add_columns, utf8

#: Distinct fragments that a task remembers before it starts afresh.
MOST_KNOWN = 1_000_000
WHITE = np.frombuffer(b" \t\n\v\f\r", np.uint8)


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes of every token, by id.  `tokenizer` is the text of a byte-level tokenizer file."""
    data, alphabet = json.loads(tokenizer), byte_alphabet()
    tokens = {i: bytes(alphabet[c] for c in t) for t, i in data["model"]["vocab"].items() if all(c in alphabet for c in t)}
    tokens |= {t["id"]: t["content"].encode() for t in data["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def forced_cuts(tokens: list[bytes]) -> np.ndarray:
    """A table of byte pairs: true where no token holds the pair and the second byte is ASCII white space."""
    cuts = np.zeros((256, 256), bool)
    cuts[:, WHITE] = True
    for token in tokens:
        for pair in zip(token, token[1:]):
            cuts[pair] = False
    return cuts


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with the column ids, the token ids of each whole text as `Tokenizer.encode(text, add_special_tokens=False)`
    gives them.  Null and empty texts have none.  `tokenizer` is the text of a byte-level tokenizer file; the driver
    reads the file and sends it to the workers."""
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, forced_cuts(token_bytes(tokenizer))))
    task: dict = {}

    def ids_of(fragments: pa.Array) -> pa.Array:
        """Token ids of distinct fragments; those met earlier in the task are looked up."""
        if not task or len(task["known"]) > MOST_KNOWN:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core a task
            model = task.get("model") or Tokenizer.from_str(shared.value[0])
            model.no_truncation()
            model.no_padding()
            task.update(model=model, known=pa.array([], pa.string()), ids=pa.array([], pa.list_(pa.int32())))
        new = fragments.filter(pc.is_null(pc.index_in(fragments, task["known"])))
        for start in range(0, len(new), 20_000):
            coded = task["model"].encode_batch_fast(new.slice(start, 20_000).to_pylist(), add_special_tokens=False)
            task["ids"] = pa.concat_arrays([task["ids"], pa.array([e.ids for e in coded], pa.list_(pa.int32()))])
        task["known"] = pa.concat_arrays([task["known"], new])
        return task["ids"].take(pc.index_in(fragments, task["known"]))

    def encode(texts: pa.Array) -> list[pa.Array]:
        data, bounds = utf8(texts)
        if not len(data):
            return [pa.array([[]] * len(texts), pa.list_(pa.int32()))]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = shared.value[1][data[:-1], data[1:]]
        cut[bounds] = True
        at = np.flatnonzero(cut).astype(np.int32)
        fragments = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data)).dictionary_encode()
        ids = ids_of(fragments.dictionary).take(fragments.indices)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
        return [pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(at, bounds)].astype(np.int32)), ids.flatten())]

    return add_columns(docs, encode, "ids array<int>", text, keep, most=4 << 20)


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """`docs` with the column decoded, the text of its token ids with special tokens written out.  Bytes that form no
    valid UTF-8 become replacement characters; null is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(token_bytes(tokenizer))
    kept = [f for f in docs.schema if f.name != "decoded" and (keep is None or f.name in keep)]
    names = [f.name for f in kept]

    def run(batches):
        tokens = pa.array(shared.value, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part.column(ids)
                data, bounds = utf8(tokens.take(lists.flatten()))
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
                whole = data.tobytes()
                texts = [whole[a:b].decode("utf-8", "replace") for a, b in zip(bounds[ends], bounds[ends[1:]])]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(texts, pa.string())],
                                                 names=[*names, "decoded"])

    schema = docs.select(*names).schema.add("decoded", "string")
    return docs.select(*dict.fromkeys([*names, ids])).mapInArrow(run, schema)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file that the driver can open."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def read_default_tokenizer() -> str:
    """The byte-level vocabulary of 50k tokens in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text that they decode to."""
    tokenizer = read_tokenizer(tokenizer_file) if tokenizer_file else read_default_tokenizer()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, tokenizer, keep=["doc_id"]), tokenizer)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
