"""Canonical ids, text clean-up, money and UTC calendar helpers."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
RATE = "decimal(9,6)"


def canonical_id(c: Column | str) -> Column:
    """Partner lead id text -> long: trimmed, one trailing '.0' dropped, digits only, else null."""
    t = F.regexp_replace(F.trim(F.col(c) if isinstance(c, str) else c), r"\.0$", "")
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with the empty string as null."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t != "", t)


def upper_trim(c: Column | str) -> Column:
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def money(c: Column | str) -> Column:
    """A partner's float amount as decimal(20,2); unparseable or out of range gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(MONEY)


def dec(value) -> Column:
    """A decimal literal with its natural precision."""
    d = Decimal(str(value))
    return F.lit(d)


def round_money(c: Column, scale: int = 2) -> Column:
    """Half-even rounding to whole cents (or another scale), as decimal(20,2)."""
    return F.bround(c, scale).cast(MONEY)


def with_vat(c: Column, scale: int = 0) -> Column:
    """Gross amount: net * 1.1, half-even to `scale` decimals (whole units by default)."""
    return F.bround(c * F.lit(Decimal("1.1")), scale).cast(MONEY)


def net_of_vat(c: Column, scale: int = 2) -> Column:
    """Net amount: gross / 1.1, half-even to `scale` decimals, computed once in decimals."""
    return F.bround(c / F.lit(Decimal("1.1")), scale).cast(MONEY)


def _tz_now() -> Column:
    return F.current_timezone()


def utc_ts(c: Column | str) -> Column:
    """The wall-clock value of an instant in UTC, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_utc_timestamp(col, _tz_now())


def utc_day(c: Column | str) -> Column:
    """UTC calendar day of an instant."""
    return F.to_date(utc_ts(c))


def utc_month(c: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_day(c), "month")


def month_start(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "month")


def parse_utc_timestamp(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text holding a UTC wall-clock time -> instant, independent of the session zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.from_utc_timestamp(F.try_to_timestamp(col, F.lit(fmt)), _tz_now())


def utc_instant(value: _dt.datetime | _dt.date) -> Column:
    """A literal instant; dates are taken at 00:00 UTC, naive datetimes as UTC."""
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value)


def in_month(ts: Column | str, period: _dt.date) -> Column:
    """Instant falls in the UTC calendar month starting at `period` (half-open range,
    so the predicate stays a plain range a Parquet scan can push down)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    start = utc_instant(period)
    end = utc_instant(add_months(period, 1))
    return (col >= start) & (col < end)


def add_months(d: _dt.date, n: int) -> _dt.date:
    m = d.month - 1 + n
    return _dt.date(d.year + m // 12, m % 12 + 1, 1)


def first_of_month(d: _dt.date) -> _dt.date:
    return _dt.date(d.year, d.month, 1)


def month_lit(d: _dt.date) -> Column:
    return F.lit(first_of_month(d))


def billing_period(day: Column | str, lag_days: int = 0) -> Column:
    """Billing month of a day under a lender's lag rule: the month of (day - lag_days),
    returned as a struct of period (first day), period_end, prior_1 and prior_2 (the
    first days of the two calendar months before)."""
    d = F.col(day) if isinstance(day, str) else day
    period = F.trunc(F.date_sub(d, lag_days), "month")
    return F.struct(
        period.alias("period"), F.last_day(period).alias("period_end"),
        F.add_months(period, -1).alias("prior_1"), F.add_months(period, -2).alias("prior_2"),
    )


def month_span(first: Column, last: Column) -> Column:
    """12 x year difference + month difference, ignoring the day."""
    return ((F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)).cast("int")
