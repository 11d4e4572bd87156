"""Shared plumbing: batch-id keyed partial logs and stream runners."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def write_partials(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's partial aggregates under `<path>/batch_id=<id>`; a replay of
    the same batch overwrites the same folder."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_partials(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stream_reader(spark: SparkSession, path: str, schema: str, files_per_batch: int):
    """A parquet stream over a table folder; a table stored as a single file is read
    through its folder with a file-name filter."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


def run_available(stream_df: DataFrame, on_batch, checkpoint: str, name: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    q = (
        stream_df.writeStream.queryName(name)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
