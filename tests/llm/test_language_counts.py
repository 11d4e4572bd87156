"""Counting n-grams by language."""

import tracemalloc

import pyarrow as pa

from leadledger.llm.language import count_grams


def test_counting_takes_little_more_than_its_tables():
    batch = pa.record_batch({"text": ["ab ab", "ab", "cd"] * 500, "lang": ["aa", "bb", "cc"] * 500})
    tracemalloc.start()
    found = pa.Table.from_batches(list(count_grams([batch])))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 60 << 20  # three tables of 16 MB
    counts = found.group_by("lang").aggregate([("n", "sum")]).to_pydict()
    # A word of two letters has two n-grams of one byte, three of two and two of three.
    assert dict(zip(counts["lang"], counts["n_sum"])) == {"aa": 7000, "bb": 3500, "cc": 3500}
