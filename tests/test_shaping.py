"""Generic shaping operators against hand-computed answers."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from leadledger.functions.core import billing_period
from leadledger.operators.shaping import conform, drop_empty, override_where, present_in, redact, with_total


def test_drop_empty(spark):
    df = spark.createDataFrame([(1, None, None), (None, None, None), (2, None, "x")], "a int, b int, c string")
    assert drop_empty(df).count() == 2
    assert drop_empty(df, "columns").columns == ["a", "c"]


def test_conform_and_override(spark):
    df = spark.createDataFrame([("12", "abc"), ("x", "d")], "raw_id string, name string")
    c = conform(df, {"lead_id": "raw_id", "customer": "name"},
                {"lead_id": "bigint", "customer": "string", "partner": "string", "missing": "int"},
                {"partner": "pct_lender"})
    assert [tuple(r) for r in c.collect()] == [(12, "abc", "pct_lender", None), (None, "d", "pct_lender", None)]
    o = override_where(c, F.col("lead_id").isNull(), {"customer": "unknown"})
    assert [r["customer"] for r in o.collect()] == ["abc", "unknown"]


def test_redact(spark):
    df = spark.createDataFrame([("0912", "tok", "Nguyễn", 1)], "phone_number string, token string, name string, id int")
    r = redact(df, ["name", "phone_number"], {"phone_number": "token"})
    assert r.columns == ["phone_number", "token", "id"] and r.first()["phone_number"] == "tok"


def test_present_in_with_or(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "k int, v string")
    other = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    assert sorted(r["v"] for r in present_in(df, other, "k").collect()) == ["a"]
    got = sorted(r["v"] for r in present_in(df, other, "k", F.col("v") == "c").collect())
    assert got == ["a", "c"]


def test_with_total_matches_brute_force(spark):
    rows = [("x", None, 1.0), ("x", None, 2.0), ("y", "p", 3.0), (None, "p", 4.0), ("x", "q", None)]
    df = spark.createDataFrame(rows, "a string, b string, v double")
    out = {(r["a"], r["b"]): (r["n"], r["s"]) for r in
           with_total(df, ["a", "b"], [F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")]).collect()}
    want = defaultdict(lambda: [0, None])
    for a, b, v in rows:
        cell = want[(a, b)]
        cell[0] += 1
        if v is not None:
            cell[1] = v if cell[1] is None else cell[1] + v
    want = {k: tuple(v) for k, v in want.items()}
    want[("TOTAL", "TOTAL")] = (5, 10.0)
    assert out == want


def test_billing_period_lag(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 20),), (dt.date(2024, 3, 31),)], "d date")
    got = df.select(billing_period("d", 25).alias("b")).collect()
    assert tuple(got[0]["b"]) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29), dt.date(2024, 1, 1), dt.date(2023, 12, 1))
    assert got[1]["b"]["period"] == dt.date(2024, 3, 1)
