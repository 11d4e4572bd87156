"""Daily forwarded leads per client, maintained as gateway requests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.core import utc_day
from ..plans.cards import gateway_telco_lead_id
from ..sources.storage import work_dir
from ..sources.tables import SCHEMAS, table_path
from .common import read_partials, run_available, stream_reader, write_partials

PARTIAL_SCHEMA = "client_code STRING, day DATE, telco_lead_id BIGINT, requests BIGINT"


def daily_partials(requests: DataFrame) -> DataFrame:
    """Per (client, UTC day, carrier lead id): forwarded request count.  Keeping the id
    in the key lets distinct leads be counted exactly after merging batches."""
    f = requests.filter(F.col("request_type") == "forward_lead")
    return f.groupBy(
        "client_code", utc_day("created_at").alias("day"), gateway_telco_lead_id("downstream_param").alias("telco_lead_id")
    ).agg(F.count(F.lit(1)).alias("requests"))


def update_daily_forwards(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> None:
    stream = stream_reader(spark, source, SCHEMAS["gateway_requests"], files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_partials(daily_partials(batch), batch_id, f"{state}/partials")

    run_available(stream, on_batch, f"{state}/_checkpoint", "gateway_daily_forwards")


def daily_forwards(spark: SparkSession, state: str) -> DataFrame:
    p = read_partials(spark, f"{state}/partials", PARTIAL_SCHEMA)
    return p.groupBy("client_code", "day").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.count_distinct("telco_lead_id").alias("leads")
    )


def stream_gateway_daily_forwards(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Run the gateway stream over a data folder's requests and return the daily table."""
    st = state or work_dir(spark, "gateway_daily")
    update_daily_forwards(spark, table_path(data_dir, "gateway_requests"), st)
    return daily_forwards(spark, st)
