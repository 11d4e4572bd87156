"""Consecutive line numbers over a sorted DataFrame without a single-task window.

Rows are range-partitioned and sorted on the order keys; per-partition row
counts (one small row per partition) give each partition its offset, and the
line number is the offset plus the row's rank inside its partition.  The
sorted frame is checkpointed so both passes see identical partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import checkpoint_dir, materialize


def number_rows(df: DataFrame, order: list, name: str = "line_no", partitions: int | None = None) -> DataFrame:
    """Add `name` = 1..n following `order` (a list of columns, ascending, nulls first)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = materialize(
        df.repartitionByRange(n, *[k.asc_nulls_first() for k in keys]).withColumn("_pid", F.spark_partition_id())
    )
    counts = sorted((r["_pid"], r["_n"]) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = {}, 0
    for pid, cnt in counts:
        offsets[pid] = running
        running += cnt
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) if offsets else None
    w = Window.partitionBy("_pid").orderBy(*[k.asc_nulls_first() for k in keys])
    out = ranged.withColumn("_rn", F.row_number().over(w))
    off = F.element_at(offset_map, F.col("_pid")) if offset_map is not None else F.lit(0)
    return out.withColumn(name, (off + F.col("_rn")).cast("int")).drop("_pid", "_rn")
