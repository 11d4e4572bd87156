"""Near-duplicate classes against a comparison of all pairs."""

import random

import pytest

from leadledger.llm import near
from leadledger.operators import graph


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def classes_by_all_pairs(texts):
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both / (len(a) + len(sets[j]) - both) >= 0.8 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def edited(rng, words, changes, pool):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(pool)}"
    return words


@pytest.mark.parametrize("pool", [3, 10 ** 9])
def test_families_with_near_and_distant_copies(spark, pool):
    """Copies with up to 12 changed words of 150 lie on both sides of the limit.  A small pool of new words, each at one of few
    places, makes changes that several copies share."""
    rng, texts = random.Random(pool), []
    passage = [f"common{i}" for i in range(70)]
    for family in range(3):
        original = [f"w{family}x{rng.randrange(400)}" for _ in range(150)]
        texts += [" ".join(edited(rng, original, rng.randrange(13), pool)) for _ in range(90)]
        # Texts that share a long passage, and some of them also most of the rest.
        rest = [f"r{family}x{rng.randrange(400)}" for _ in range(60)]
        texts += [" ".join(passage + edited(rng, rest, rng.choice([1, 2, 40]), pool)) for _ in range(30)]
    rng.shuffle(texts)
    found = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = classes_by_all_pairs(texts)
    assert 10 < len(set(expected)) < len(texts)
    assert {row.doc_id: row.class_id for row in found} == dict(enumerate(expected))


def test_few_documents_stay_in_few_partitions(spark, monkeypatch):
    """Where a session shuffles into many partitions, the steps of the search must not each start as many tasks."""
    kept, materialize = [], near.materialize

    def noted(df):
        kept.append(materialize(df))
        return kept[-1]

    for module in (near, graph):
        monkeypatch.setattr(module, "materialize", noted)
    settings = {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rng = random.Random(5)
    original = [f"w{i}" for i in range(150)]
    texts = [" ".join(edited(rng, original, changes, 10 ** 9)) for changes in (0, 1, 2, 3, 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = near.near_duplicates(docs).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {row.doc_id: row.class_id for row in found} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4}
    assert len(kept) > 10 and {df.rdd.getNumPartitions() for df in kept} <= {0, 1}
