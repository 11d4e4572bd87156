"""Point-in-time aggregates: what had happened to a key by a given day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of(events: DataFrame, questions: DataFrame, key: str, day: str, running: dict[str, Column]) -> DataFrame:
    """One row per distinct (key, day) of `questions` with the `running` aggregates of all `events` of the key up to
    and including that day, null or 0 where there are none.

    Events and questions are merged into one sequence per key and aggregated as it goes by, so no event is ever paired
    with a question.  Give `events` with one row per (key, day), aggregated beforehand: then a key that holds a large
    share of all events is no longer than the days it has.  Null keys and days belong to nobody and are left out."""
    asked = questions.select(key, day).distinct().withColumn("_asked", F.lit(True))
    both = events.withColumn("_asked", F.lit(False)).unionByName(asked, allowMissingColumns=True).dropna(subset=[key, day])
    so_far = Window.partitionBy(key).orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select(key, day, "_asked", *[c.over(so_far).alias(n) for n, c in running.items()]).where("_asked").drop("_asked")
