"""Landed files give back what was put in, and only the months asked for are opened."""

import datetime as dt
import gzip
import random
import unicodedata

from builders import table
from leadledger.plans.multichannel import landed_feedback
from leadledger.plans.percentage import statement_files
from leadledger.sources.landed import land_months, read_landed

PARTS = ['"', '""', "\\", "\\N", "\n", "\r", "\r\n", ",", " ", "é", "#", "\t", "null", "'", "\x00", "﻿", "Đã vay"]


def test_texts_come_back_letter_for_letter(spark, tmp_path):
    rng = random.Random(1)
    text = lambda: rng.choice([None, "", " "]) if rng.random() < 0.3 else "".join(rng.choices(PARTS, k=rng.randrange(1, 6)))
    rows = [(text(), text(), text(), dt.date(2023, 1 + k % 3, 1)) for k in range(3000)] + [(None, None, None, dt.date(2023, 1, 1))] * 2
    land_months(spark.createDataFrame(rows, "a string, b string, c string, month date").repartition(4), str(tmp_path / "files"))
    back = read_landed(spark, str(tmp_path / "files"), "a string, b string, c string", [dt.date(2023, k, 1) for k in (1, 2, 3)])
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))


def test_feedback_of_three_months_opens_no_other_file(spark, tmp_path):
    rows = [dict(lead_id=f" {k}.0", telco="telco_a", qualify="y ", reason=None if k % 2 else "", month=dt.date(2023, m, 1))
            for k, m in enumerate([3, 4, 6, 6, 7])]
    path = str(tmp_path / "files")
    land_months(table(spark, "lead_feedback", rows), path)
    for month in ("2023-03-01", "2023-07-01"):  # a file that can't be opened
        (tmp_path / "files" / f"month={month}" / "part-x.csv.gz").write_bytes(gzip.compress(b"lead_id\n1\n" * 99)[:20])
    (tmp_path / "files" / "month=2023-05-01").mkdir()
    (tmp_path / "files" / "month=2023-05-01" / "part-0.csv").write_text("lead_id,telco,submit_data,duplicate_data,qualify,reason\n")
    found = landed_feedback(spark, path, dt.date(2023, 6, 1)).collect()
    assert sorted((r.lead_id, r.qualify, r.reason, r.month.month, r.is_newest) for r in found if r.reason is not None) == [(" 2.0", "y ", "", 6, True)]
    assert sorted((r.lead_id, r.month.month, r.is_newest) for r in found) == [(" 1.0", 4, False), (" 2.0", 6, True), (" 3.0", 6, True)]


def test_statement_files_with_changing_headings(spark, tmp_path):
    files = {
        "2023-01-01": 'Lead_ID,Ngày gửi data,Địa chỉ,DoanhSố,HoaHồng,Mã sản phẩm,Ngày GN,Số hợp đồng\n 7 ,"","a ""b"", c\nd",1.5,,x,2023-01-02,C1\n\n,,,,,,,\n',
        "2023-02-01": unicodedata.normalize("NFD", " số  HỢP đồng: ,,ngày gn,MÃ SẢN PHẨM,hoahồng,note,doanhsố,địa chỉ,ngày gửi data,LEAD_ID.\n")
        + "C2,z,,p\\,2,only a note,1e7,,,8\n,,,,,left out,,,,\n",
        "2023-03-01": "lead_id,ngay_gui_data,dia_chi,doanhso,hoahong,ma_san_pham,ngay_gn\n9,,,,,,\n",
    }
    for month, text in files.items():
        folder = tmp_path / "files" / f"statement_month={month}"
        folder.mkdir(parents=True)
        (folder / "part-0.csv").write_text(text, encoding="utf-8")
    rows = statement_files(spark, str(tmp_path / "files"), str(tmp_path / "aside")).orderBy("statement_month").collect()
    assert [tuple(r) for r in rows] == [
        (" 7 ", "", 'a "b", c\nd', 1.5, None, "x", "2023-01-02", "C1", dt.date(2023, 1, 1)),
        ("8", None, None, 1e7, 2.0, "p\\", None, "C2", dt.date(2023, 2, 1))]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "aside")).collect()] == [(dt.date(2023, 3, 1), ["contract_no"])]
