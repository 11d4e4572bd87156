"""Operators against brute-force versions on small rows built here (odd rows included)."""

import random

from leadledger.operators.graph import min_label_components
from leadledger.operators.matching import latest_per_key, two_way, waterfall
from leadledger.operators.sequence import number_rows


def test_waterfall_tiers_and_residue(spark):
    left = spark.createDataFrame(
        [("c1", "p1", "n1"), ("c2", "p9", "n2"), ("c3", None, None), ("c4", "p2", None), ("c5", None, "n3")],
        "contract string, phone string, nid string",
    )
    right = spark.createDataFrame(
        [(1, "p1", "n2"), (2, "p1", None), (3, None, "n2"), (4, "p3", "n1"), (5, None, None)],
        "lead_id int, l_phone string, l_nid string",
    )
    out = waterfall(left, right, [("phone", "phone", "l_phone"), ("nid", "nid", "l_nid")], "contract", ["lead_id"])
    got = sorted((r["contract"], r["match_tier"], r["lead_id"]) for r in out.collect())
    assert got == [
        ("c1", "phone", 1), ("c1", "phone", 2),
        ("c2", "nid", 1), ("c2", "nid", 3),
        ("c3", "none", None), ("c4", "none", None), ("c5", "none", None),
    ]


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(1, 5), i, f"v{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "k string, day int, id int, v string")
    got = {r["k"]: (r["day"], r["id"], r["v"]) for r in latest_per_key(df, "k", ["day", "id"], ["v"]).collect()}
    want = {}
    for k, day, i, v in rows:
        if k is not None and (k not in want or (day, i) > want[k][:2]):
            want[k] = (day, i, v)
    assert got == want


def test_two_way(spark):
    a = spark.createDataFrame([("x",), ("y",), (None,), ("y",)], "p string")
    b = spark.createDataFrame([("y",), ("z",), (None,)], "p string")
    got = sorted(tuple(r) for r in two_way(a, b, "p").collect())
    assert got == [("x", "ours_only"), ("y", "both"), ("z", "theirs_only")]


def test_number_rows_is_a_global_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, id int").repartition(7)
    out = number_rows(df, ["a", "b", "id"], "n", partitions=5).collect()
    got = [r["id"] for r in sorted(out, key=lambda r: r["n"])]
    want = [r[2] for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))]
    assert got == want
    assert sorted(r["n"] for r in out) == list(range(1, 501))


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comp = {}
    for n, label in nodes.items():
        if label is not None:
            r = find(n)
            comp[r] = min(comp.get(r, label), label)
    return {n: comp.get(find(n)) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = {f"n{i}": (i if rnd.random() < 0.7 else None) for i in range(120)}
    edges = [(f"n{rnd.randrange(120)}", f"k{rnd.randrange(60)}") for _ in range(150)]
    labels = spark.createDataFrame(list(nodes.items()), "node string, label int")
    e = spark.createDataFrame(edges, "node string, key string")
    got = {r["node"]: r["label"] for r in min_label_components(labels, e, ["node"]).collect()}
    assert got == _brute_components(nodes, edges)


def test_components_on_a_long_chain(spark):
    # A chain n0 - n1 - ... - n99 linked through alternating phone and id keys, with the
    # smallest label at the far end: every node must end with that label.
    n = 100
    labels = spark.createDataFrame([(f"n{i}", n - i) for i in range(n)] + [("lonely", None)], "node string, label int")
    edges = [(f"n{i}", f"{'p' if i % 2 else 'n'}:{i}") for i in range(n - 1)]
    edges += [(f"n{i + 1}", f"{'p' if i % 2 else 'n'}:{i}") for i in range(n - 1)]
    e = spark.createDataFrame(edges, "node string, key string")
    got = {r["node"]: r["label"] for r in min_label_components(labels, e, ["node"]).collect()}
    assert got == {**{f"n{i}": 1 for i in range(n)}, "lonely": None}
