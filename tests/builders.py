"""Small typed tables built in tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from leadledger.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of `name`'s schema; unspecified columns are null."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
