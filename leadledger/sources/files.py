"""Landed partner files: headed CSV, monthly statement histories and workbooks.

Partner statements arrive as files, one per month.  These readers turn a folder
of such files into one typed DataFrame, tagging each row with the file it came
from, so every later step works on a single table.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import clean_name


def scan_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Headed UTF-8 CSV with a declared schema; a header-only file gives no rows."""
    return spark.read.option("header", True).option("encoding", "UTF-8").option("mode", "PERMISSIVE").schema(
        schema
    ).csv(path)


def scan_statement_history(spark: SparkSession, path: str, schema: str | T.StructType, fmt: str = "csv",
                           month_pattern: str = r"(\d{4}-\d{2})", month_col: str = "month") -> DataFrame:
    """Stack every monthly file under `path` and tag each row with the month in its file name
    (the first `YYYY-MM` in the name by default), as the first day of that month."""
    reader = spark.read.schema(schema)
    df = reader.option("header", True).csv(path) if fmt == "csv" else reader.format(fmt).load(path)
    name = F.col("_metadata.file_name")
    month = F.to_date(F.concat(F.regexp_extract(name, month_pattern, 1), F.lit("-01")), "yyyy-MM-dd")
    return df.withColumn(month_col, month).withColumn("source_file", name)


def split_latest(history: DataFrame, month_col: str = "month") -> tuple[DataFrame, DataFrame]:
    """(rows of the newest month, rows of earlier months) of a stacked history."""
    newest = history.agg(F.max(month_col).alias("_m"))
    latest = history.join(newest, history[month_col] == newest["_m"], "left_semi")
    earlier = history.join(newest, history[month_col] == newest["_m"], "left_anti")
    return latest, earlier


# ---------------------------------------------------------------- workbooks

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def read_sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """Cell text of one named sheet of an .xlsx workbook, row by row (missing cells are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        target = None
        for s in book.find("m:sheets", _NS):
            if s.get("name") == sheet:
                target = targets[s.get(_REL)]
        if target is None:
            return []
        target = target.lstrip("/")
        xml = z.read(target if target.startswith("xl/") else "xl/" + target)
    rows = []
    for row in ET.fromstring(xml).iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            v = c.find("m:v", _NS)
            kind = c.get("t")
            if kind == "s" and v is not None:
                text = shared[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                text = v.text if v is not None else None
            cells[_col_index(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def scan_workbooks(spark: SparkSession, path: str, sheet: str, schema: T.StructType, skip_rows: int = 0,
                   skip_cols: int = 0) -> DataFrame:
    """Every .xlsx workbook under `path` as rows of `schema`: the named sheet, after
    `skip_rows` banner rows and `skip_cols` leading columns; the first remaining row is
    the header (names cleaned), unnamed columns are dropped, values cast by the schema.
    Each workbook is one row of a binary-file scan, parsed by its own task."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option(
        "recursiveFileLookup", True).load(path).select("path", "content")
    names = [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names] +
                               [T.StructField("source_file", T.StringType())])

    def parse(batches):
        for pdf in batches:
            out = []
            for p, content in zip(pdf["path"], pdf["content"]):
                rows = [r[skip_cols:] for r in read_sheet_rows(bytes(content), sheet)[skip_rows:]]
                if not rows:
                    continue
                header = [clean_name(h) if h else None for h in rows[0]]
                for r in rows[1:]:
                    rec = {h: (r[i] if i < len(r) else None) for i, h in enumerate(header) if h}
                    if any(v not in (None, "") for v in rec.values()):
                        out.append({**{n: rec.get(n) for n in names}, "source_file": p})
            yield pd.DataFrame(out, columns=names + ["source_file"])

    raw = files.mapInPandas(parse, text_schema)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], "source_file")


# ---------------------------------------------------------------- relational extracts

def scan_jdbc(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A filtered extract from a relational database, read in parallel ranges of a numeric
    column when one is given.  Credentials come from `properties`, never from code."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) extract")
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower).option("upperBound", upper)
        .option("numPartitions", partitions)
        .load()
    )


def register_views(spark: SparkSession, data_dir: str, names) -> None:
    """Register the tables of a data folder as temporary views for SQL."""
    from .tables import read_table

    for n in names:
        read_table(spark, data_dir, n).createOrReplaceTempView(n)


def scan_warehouse(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run a parameterised SQL query (named `:param` markers) over registered views."""
    return spark.sql(sql, args=args or {})
