"""Packed token files: exact round trips, against ids that the tokenizers library gives for whole texts."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadledger.llm import text, token_files
from leadledger.llm.tokens import read_tokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("ids", [
    [7], [0, 2 ** 32 - 1], [5] * 4096, list(range(4096)), [3, 2 ** 31, 3, 4] * 50, [2 ** 32 - 1] * 9,
    [*range(100), 10 ** 9, 49407], np.random.default_rng(1).integers(0, 49408, 4095).tolist(),
])
def test_a_block_comes_back_as_it_was(ids):
    data = token_files.pack_block(np.array(ids, np.uint32))
    assert token_files.unpack_block(b"abc" + data, 3).tolist() == ids


def test_rare_large_ids_do_not_widen_a_block():
    small = np.arange(4096, dtype=np.uint32) % 16
    spiked = small.copy()
    spiked[::500] = 2 ** 30
    assert len(token_files.pack_block(spiked)) < len(token_files.pack_block(small)) + 100


def test_a_stretch_across_blocks():
    ids = np.random.default_rng(2).integers(0, 60000, 3 * token_files.BLOCK + 17).astype(np.uint32)
    starts, data = token_files.pack(ids)
    for first, end in [(0, 1), (4095, 4097), (5000, 12305), (4096, 8192), (0, None), (12304, 12305), (7, 7)]:
        assert token_files.unpack(starts, data, first, end).tolist() == ids[first:end].tolist()


def test_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT", 50)
    monkeypatch.setattr(token_files, "PIECE_BYTES", 500)
    monkeypatch.setattr(token_files, "MOST_KNOWN", 20)
    monkeypatch.setattr(text, "STRETCH_BYTES", 400)
    texts = {5: None, -3: "", 9: "It's 3 CATS　and <|endoftext|> dogs!", 2: "Été \t 日本\n" * 40, 11: " \n ", 3: "\x01 a\x01 \x01\x01", 4: "x" * 3000,
             **{k: f"plain text number {k}" for k in range(100, 160)}}
    rows = [(t, k, "other") for k, t in texts.items()] + [("first", 9, None), ("no id", None, None)]  # a repeated and a null id
    docs = spark.createDataFrame(rows, "text string, doc_id long, ids string").repartition(5)
    token_files.write_token_files(docs, read_tokenizer(VOCABULARY), str(tmp_path / "files"))

    model, start, expected = Tokenizer.from_file(VOCABULARY), 0, []
    for said, key, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0] or "")):
        ids = model.encode(said or "", add_special_tokens=False).ids + [1]
        expected.append((key, start, ids))
        start += len(ids)
    found = token_files.read_token_files(spark, str(tmp_path / "files")).collect()
    assert sorted([(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found], key=lambda r: r[1]) == expected
    whole = [i for _, _, ids in expected for i in ids]
    for first, count in [(0, 10), (45, 200), (start - 3, 10), (start, 5)]:
        assert token_files.read_ids(spark, str(tmp_path / "files"), first, count).tolist() == whole[first:first + count]


def test_no_documents(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer(VOCABULARY), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert token_files.read_ids(spark, str(tmp_path / "none"), 0, 5).tolist() == []
