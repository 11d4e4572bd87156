"""Streams give the batch answer whatever the arrival order, and restarts neither lose nor repeat rows."""

import os
import random

from pyspark.sql import functions as F

from leadledger.plans.multichannel import latest_feedback_per_lead_df
from leadledger.sources.tables import read_table
from leadledger.streaming import feedback, gateway


def _split_into_files(df, folder, parts, seed):
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    os.makedirs(folder, exist_ok=True)
    chunks = [rows[i::parts] for i in range(parts)]
    return [(i, chunk) for i, chunk in enumerate(chunks)]


def _write_chunk(spark, schema, folder, i, chunk):
    spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part_{i:03d}")


def test_latest_feedback_stream_any_order_and_restart(spark, odd_dir, tmp_path):
    src = read_table(spark, odd_dir, "lead_feedback")
    expected = {tuple(r) for r in latest_feedback_per_lead_df(src).select(
        "lead_id", "qualified", "latest_month", "months_seen").collect()}
    landing = str(tmp_path / "landing")
    chunks = _split_into_files(src, landing, 6, seed=5)
    state = str(tmp_path / "state")
    for i, chunk in chunks[:3]:
        _write_chunk(spark, src.schema, landing, i, chunk)
    feedback.update_verdicts(spark, landing + "/*", state)
    # A second run with nothing new adds nothing.
    feedback.update_verdicts(spark, landing + "/*", state)
    for i, chunk in chunks[3:]:
        _write_chunk(spark, src.schema, landing, i, chunk)
    feedback.update_verdicts(spark, landing + "/*", state)
    got = {tuple(r) for r in feedback.current_verdicts(spark, state).collect()}
    assert got == expected


def test_gateway_daily_stream_matches_batch(spark, odd_dir, tmp_path):
    src = read_table(spark, odd_dir, "gateway_requests")
    landing = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    chunks = _split_into_files(src, landing, 4, seed=9)
    for i, chunk in chunks:
        _write_chunk(spark, src.schema, landing, i, chunk)
        gateway.update_daily_forwards(spark, landing + "/*", state)
    gateway.update_daily_forwards(spark, landing + "/*", state)
    got = {tuple(r) for r in gateway.daily_forwards(spark, state).collect()}
    want = {tuple(r) for r in gateway.daily_partials(src).groupBy("client_code", "day").agg(
        F.sum("requests").cast("bigint"), F.count_distinct("telco_lead_id")).collect()}
    assert got == want
    assert sum(r[2] for r in got) == src.filter(F.col("request_type") == "forward_lead").count()
