"""Choosing the billing period.

A period is the first day of a calendar month.  When a caller names none,
jobs close the month of our latest lead (UTC creation month): one aggregate
over a single pruned column, returned to the driver as a scalar, so every
partner's job closes the same month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.core import first_of_month


def latest_month(df: DataFrame, month_col: Column | str) -> _dt.date:
    """First day of the latest month in a date column (pass `utc_day(ts)` for instants)."""
    col = F.col(month_col) if isinstance(month_col, str) else month_col
    value = df.select(F.max(col).alias("m")).first()["m"]
    if value is None:
        raise ValueError("no rows to choose a period from")
    return first_of_month(value)


def as_period(value) -> _dt.date:
    """Accept a date, a datetime or 'YYYY-MM[-DD]' text; return the month's first day."""
    if isinstance(value, str):
        parts = [int(p) for p in value.split("-")]
        return _dt.date(parts[0], parts[1], 1)
    if isinstance(value, _dt.datetime):
        return _dt.date(value.year, value.month, 1)
    return first_of_month(value)


def close_month(leads: DataFrame) -> _dt.date:
    """The default period: UTC month of the latest lead creation."""
    from ..functions.core import utc_day

    return latest_month(leads, utc_day("created_at"))


def resolve(tables, period) -> _dt.date:
    """The given period as a month start, or the default close month of the tables."""
    return as_period(period) if period is not None else close_month(tables.leads)
