"""Short license notices in made-up texts."""

import random

from leadledger.llm import licenses


def words(rng, n):
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))


def test_five_words_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    notices = [(str(i), words(rng, 5)) for i in range(300)]
    rows = [(i, f"{words(rng, 10 + i % 7)} {notice} {words(rng, 20)}") for i, (_, notice) in enumerate(notices)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(notices, "license string, notice string"))
    assert [row.doc_id for row in found.collect() if row.licenses != [str(row.doc_id)]] == []


def test_notices_of_three_and_four_words(spark):
    rng = random.Random(5)
    rows = [(i, f"{words(rng, i)} All rights reserved. {words(rng, 30)} CC BY 4.0") for i in range(60)] + [(60, "all rights are reserved, cc by 3.0")]
    notices = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    both = (["CC-BY-4.0", "LicenseRef-All-Rights-Reserved"], 2)
    assert {row.doc_id: (row.licenses, row.n_notices) for row in found} == {i: both for i in range(60)} | {60: ([], 0)}
