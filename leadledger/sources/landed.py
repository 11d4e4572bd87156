"""Partner files as they land: headed UTF-8 CSV, one folder per month.

The month stands only in the folder's name (`month=2023-12-01`), so a reader that asks
for some months opens no file of the others.  The files are plain CSV that loses
nothing: an empty field is null and `""` is empty text; quotation marks are doubled,
and blanks, backslashes and line breaks inside quotes stand for themselves.  Since a
line break may belong to a text, a file is read by one task: land a large month as
several files.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from ..functions.names import fold_accents

CSV = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}


def land_months(df: DataFrame, path: str, month_col: str = "month") -> None:
    """Write `df` as landed files, a folder for each month under the new folder `path`."""
    df.write.options(**CSV, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).partitionBy(month_col).csv(path)


def landed_reader(spark: SparkSession) -> DataFrameReader:
    """A reader of landed files.  Spark turns every text that equals its null marker into null, so the marker is one
    that no text can hold: it is drawn anew each time."""
    return spark.read.options(**CSV, multiLine=True, nullValue=uuid.uuid4().hex)


def read_landed(spark: SparkSession, path: str, schema: str, months: list[_dt.date], month_col: str = "month") -> DataFrame:
    """The landed rows of `months`, in the columns of `schema` and their order in it, and the month.  A month without
    a file, or with headings only, adds no rows.  A file with other headings than the schema's is an error."""
    files = landed_reader(spark).option("enforceSchema", False).schema(f"{schema}, {month_col} DATE").csv(path)
    return files.where(F.col(month_col).isin(months))


def heading(text: str) -> str:
    """A file's heading as it is compared: trimmed, lower-cased, without accents and punctuation, inner blanks as '_'."""
    return re.sub(r"[^0-9a-z_]", "", re.sub(r"\s+", "_", fold_accents(text).strip().lower()))


def read_by_heading(spark: SparkSession, path: str, headings: dict[str, str], schema: str,
                    month_col: str = "month") -> tuple[DataFrame, DataFrame]:
    """All months' files as one table of `schema` and the month, though headings, their order and the columns beside
    them change between months; and (month, missing) for months that were set aside as they lack a heading.

    `headings` gives the column for each heading, in the form that `heading` returns; others are ignored.  Lines
    without a value in any of the columns add no row.  Each month's first line is read to plan the table."""
    kinds = spark.createDataFrame([], schema).schema
    folders = spark.read.format("binaryFile").load(path).select(F.col(month_col).cast("date").alias("m")).distinct()
    tables, aside = [spark.createDataFrame([], f"{schema}, {month_col} DATE")], []
    for month in sorted(r.m for r in folders.collect()):
        file = landed_reader(spark).csv(f"{path}/{month_col}={month.isoformat()}")
        found = {headings[heading(c)]: F.col(f"`{c.replace('`', '``')}`") for c in file.columns if heading(c) in headings}
        missing = [f.name for f in kinds if f.name not in found]
        if missing:
            aside.append((month, missing))
            continue
        columns = [found[f.name].try_cast(f.dataType).alias(f.name) for f in kinds]
        tables.append(file.select(*columns).dropna("all").withColumn(month_col, F.lit(month)))
    return reduce(DataFrame.unionByName, tables), spark.createDataFrame(aside, "month DATE, missing ARRAY<STRING>")
