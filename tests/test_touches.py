"""Sends before a disbursal, against a loop over every send."""

import datetime as dt
import random

from builders import table
from leadledger.operators.asof import as_of
from pyspark.sql import functions as F


class Held:
    """The tables of a test, by name."""

    def __init__(self, **tables):
        self.__dict__.update(tables)


def test_running_totals_include_the_day_itself(spark):
    events = spark.createDataFrame([("a", 1, 5), ("a", 3, 7), ("b", 2, 1), (None, 1, 9)], "k string, day int, n int")
    asked = spark.createDataFrame([("a", 0), ("a", 3), ("a", 3), ("a", 9), ("b", 2), ("c", 5), (None, 1)], "k string, day int")
    found = {(r.k, r.day): r.n for r in as_of(events, asked, "k", "day", {"n": F.sum("n")}).collect()}
    assert found == {("a", 0): None, ("a", 3): 12, ("a", 9): 12, ("b", 2): 1, ("c", 5): None}
