"""Landed-file readers: CSV, monthly histories, workbooks, SQL over registered views."""

import datetime as dt
import os
import zipfile

from pyspark.sql import types as T

from leadledger.functions.names import clean_name, clean_names
from leadledger.sources.files import (
    read_sheet_rows, register_views, scan_csv, scan_statement_history, scan_warehouse, scan_workbooks, split_latest,
)


def test_scan_csv_header_only_and_leading_zeros(spark, tmp_path):
    (tmp_path / "a.csv").write_text("phone,amount\n0912345678,1.5\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("phone,amount\n", encoding="utf-8")
    df = scan_csv(spark, str(tmp_path), "phone string, amount double")
    assert [tuple(r) for r in df.collect()] == [("0912345678", 1.5)]
    assert scan_csv(spark, str(tmp_path / "b.csv"), "phone string, amount double").count() == 0


def test_statement_history_tags_months(spark, tmp_path):
    for m, rows in [("2023-05", ["1,Y"]), ("2023-06", ["2,N", "3,Y"]), ("2023-07", [])]:
        (tmp_path / f"feedback_{m}.csv").write_text("lead_id,qualify\n" + "\n".join(rows) + "\n", encoding="utf-8")
    h = scan_statement_history(spark, str(tmp_path), "lead_id string, qualify string")
    got = sorted((r["lead_id"], r["month"]) for r in h.collect())
    assert got == [("1", dt.date(2023, 5, 1)), ("2", dt.date(2023, 6, 1)), ("3", dt.date(2023, 6, 1))]
    latest, earlier = split_latest(h)
    assert sorted(r["lead_id"] for r in latest.collect()) == ["2", "3"]
    assert [r["lead_id"] for r in earlier.collect()] == ["1"]


def _xlsx(path, sheet, rows):
    """A minimal workbook: one named sheet of inline strings (made up for the test)."""
    def col(i):
        s = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s

    cells = []
    for ri, row in enumerate(rows, start=1):
        cs = "".join(
            f'<c r="{col(ci)}{ri}" t="inlineStr"><is><t>{v}</t></is></c>' for ci, v in enumerate(row) if v is not None
        )
        cells.append(f'<row r="{ri}">{cs}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="Other" sheetId="1" r:id="rId1"/>'
                   f'<sheet name="{sheet}" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData>{''.join(cells)}</sheetData></worksheet>")


def test_workbooks_skip_banner_and_clean_headers(spark, tmp_path):
    rows = [["Statement"], ["made-up banner"], [None, "Mã hợp đồng", "Số tiền vay", None],
            [None, "HD1", "1000", "x"], [None, None, None, None], [None, "HD2", "bad", None]]
    _xlsx(tmp_path / "stmt_2023-06.xlsx", "Disbursed", rows)
    assert read_sheet_rows((tmp_path / "stmt_2023-06.xlsx").read_bytes(), "Missing") == []
    schema = T.StructType([T.StructField("ma_hop_dong", T.StringType()), T.StructField("so_tien_vay", T.DoubleType())])
    df = scan_workbooks(spark, str(tmp_path), "Disbursed", schema, skip_rows=2, skip_cols=1)
    got = sorted((r["ma_hop_dong"], r["so_tien_vay"]) for r in df.collect())
    assert got == [("HD1", 1000.0), ("HD2", None)]


def test_clean_names(spark):
    assert clean_name("Ngày giải ngân (VND)") == "ngay_giai_ngan_vnd"
    assert clean_name("Đơn vị", upper=True) == "DON_VI"
    df = spark.createDataFrame([(1, 2)], "`Số HĐ` int, `số hđ` int")
    assert clean_names(df).columns == ["so_hd", "so_hd_1"]


def test_warehouse_sql_with_parameters(spark, sf001):
    register_views(spark, sf001, ["leads"])
    n = scan_warehouse(spark, "SELECT count(*) AS n FROM leads WHERE bank_code = :bank", {"bank": "pct_lender"})
    assert n.first()["n"] == spark.read.parquet(os.path.join(sf001, "leads.parquet")).filter(
        "bank_code = 'pct_lender'").count()
