"""Per-phone jobs on a lead log where one phone carries a third of all rows (made-up rows)."""

import datetime as dt
import random

from builders import table

from leadledger.operators.matching import join_dealt, rows_with_keys
from leadledger.plans import leads as L
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def skewed_leads(spark, n=3000, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        phone = "0999999999" if hot else (None if i % 97 == 0 else f"09{rnd.randrange(400):08d}")
        sent = dt.datetime(2023, 5, 1 + rnd.randrange(3 if hot else 20), rnd.randrange(24), tzinfo=UTC)
        rows.append(dict(
            lead_id=10_000 + i, phone_number=phone, bank_code=rnd.choice(["pct_lender", "tier_bank"]),
            bound_code="UPL B04", score=600, created_at=sent, sent_at=None if i % 89 == 0 else sent,
            was_sent=True, send_info="b", unique_token=str(i), pre_scoring_data='{"is_qualified": true}',
        ))
    return table(spark, "leads", rows), rows


def test_send_sequence_under_skew(spark):
    df, rows = skewed_leads(spark)
    got = {r["lead_id"]: (r["seq"], r["is_last"]) for r in L.send_sequence_per_phone_df(df).collect()}
    by_phone = {}
    for r in rows:
        if r["bank_code"] == "pct_lender" and r["sent_at"] is not None and r["phone_number"] is not None:
            by_phone.setdefault(r["phone_number"], []).append((r["sent_at"].date(), r["lead_id"]))
    want = {}
    for items in by_phone.values():
        items.sort()
        for k, (_, lead) in enumerate(items, start=1):
            want[lead] = (k, k == len(items))
    assert got == want


def test_latest_send_day_under_skew(spark):
    df, rows = skewed_leads(spark, seed=2)
    got = sorted(r["lead_id"] for r in L.latest_send_day_per_phone_df(df).collect())
    best = {}
    for r in rows:
        if r["bank_code"] == "tier_bank" and r["sent_at"] is not None and r["phone_number"] is not None:
            best[r["phone_number"]] = max(best.get(r["phone_number"], dt.date.min), r["sent_at"].date())
    want = sorted(r["lead_id"] for r in rows if r["bank_code"] == "tier_bank" and r["sent_at"] is not None
                  and r["phone_number"] is not None and r["sent_at"].date() == best[r["phone_number"]])
    assert got == want


def test_leads_of_a_hot_phone_are_dealt_over_tasks(spark):
    df, rows = skewed_leads(spark, n=6000)
    phones = spark.createDataFrame([("0999999999",), ("none",)], "phone_number string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", False)
        found = rows_with_keys(df, phones, "phone_number", "lead_id")
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        ids = {r["lead_id"] for r in found.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert ids == {r["lead_id"] for r in rows if r["phone_number"] == "0999999999"}
    assert max(per_task) < sum(per_task) / 2


def test_pairs_of_a_hot_phone_are_dealt_over_tasks(spark):
    left = spark.createDataFrame([(i, "hot" if i % 2 else f"p{i}") for i in range(400)] + [(900, None)], "a long, phone string")
    right = spark.createDataFrame([(i, "hot" if i < 300 else f"p{i}") for i in range(400)], "b long, phone string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", False)
        joined = join_dealt(left, right, "phone", "b", most=20)
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        got = sorted((r["a"], -1 if r["b"] is None else r["b"]) for r in joined.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = [(i, b) for i in range(1, 400, 2) for b in range(300)]
    want += [(i, i if i >= 300 else -1) for i in range(0, 400, 2)] + [(900, -1)]
    assert got == sorted(want)
    assert max(per_task) < sum(per_task) / 2


def test_wanted_keys_are_not_sent_to_every_task(spark):
    # The keys are multiplied by the salts after their size is estimated.
    df, _ = skewed_leads(spark, n=60)
    found = rows_with_keys(df, df.select("phone_number").distinct(), "phone_number", "lead_id")
    assert found.count() == df.filter("phone_number IS NOT NULL").count()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
