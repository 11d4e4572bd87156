"""Current verdict per lead, maintained as monthly feedback files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.multichannel import feedback_month_partials, latest_from_partials, merge_month_partials
from ..sources.storage import work_dir
from ..sources.tables import SCHEMAS, table_path
from .common import read_partials, run_available, stream_reader, write_partials

PARTIAL_SCHEMA = (
    "lead_key BIGINT, month DATE, any_true BOOLEAN, any_false BOOLEAN, reason_true STRING, "
    "reason_false STRING, reason_null STRING, telco STRING, rows BIGINT"
)


def feedback_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return stream_reader(spark, source, SCHEMAS["lead_feedback"], files_per_batch)


def update_verdicts(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> None:
    """Fold newly arrived feedback files into the partial log at `state`."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_partials(feedback_month_partials(batch), batch_id, f"{state}/partials")

    run_available(feedback_stream(spark, source, files_per_batch), on_batch, f"{state}/_checkpoint", "feedback_verdicts")


def current_verdicts(spark: SparkSession, state: str) -> DataFrame:
    """The current verdict table: one row per lead, merged from every batch's partials."""
    partials = read_partials(spark, f"{state}/partials", PARTIAL_SCHEMA).drop("batch_id")
    return latest_from_partials(merge_month_partials(partials)).select(
        "lead_id", "qualified", "latest_month", "months_seen"
    )


def stream_latest_feedback(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Run the verdict stream over the feedback files of a data folder and return the current verdicts."""
    st = state or work_dir(spark, "feedback_verdicts")
    update_verdicts(spark, table_path(data_dir, "lead_feedback"), st)
    return current_verdicts(spark, st)
