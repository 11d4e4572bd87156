"""Boundaries of every pricing and banding rule, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadledger.functions import attributes as A
from leadledger.functions.core import canonical_id, net_of_vat, with_vat
from leadledger.plans.multichannel import disbursals_in_window_df


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_canonical_id(spark):
    df = one_col(spark, ["123", "123.0", " 123 ", "abc", None, "", "12.5", "99999999999999999999"], "x string")
    got = [r[0] for r in df.select(canonical_id("x")).collect()]
    assert got == [123, 123, 123, None, None, None, None, None]


@pytest.mark.parametrize(
    "score,band",
    [(-1, "NO-SCORE"), (0, "re-check"), (549, "re-check"), (550, "VT60"), (585, "VT60"), (586, "VT47"),
     (625, "VT47"), (626, "VT37"), (None, None)],
)
def test_percentage_bands(spark, score, band):
    df = spark.createDataFrame([(score,)], "s int")
    assert df.select(A.percentage_band(F.col("s"))).first()[0] == band


def test_score_used_falls_back_to_range(spark):
    df = spark.createDataFrame([(None, "510-539"), (601, "510-539"), (None, None), (None, "abc")], "score int, r string")
    assert [r[0] for r in df.select(A.score_used("score", "r")).collect()] == [510, 601, None, None]


@pytest.mark.parametrize(
    "ptype,band,amount,fee",
    [("CC", None, None, 495000), ("UPL", "B03", 10e6, 1000000), ("UPL", "B04", 43e6, 1400000),
     ("UPL", "B04", 43000001.0, 1600000), ("UPL", "B05", 65e6, 1800000), ("UPL", "B05", 65000001.0, 2000000),
     ("UPL", None, 1e6, 0), ("UPL", "B04", None, 0), ("UPL", "B09", 1e6, 0)],
)
def test_tiered_fee(spark, ptype, band, amount, fee):
    df = spark.createDataFrame([(ptype, band, amount)], "p string, b string, a double")
    got = df.select(A.tiered_gross_fee(F.col("p"), F.col("b"), F.col("a").cast("decimal(20,2)"))).first()[0]
    assert got == Decimal(fee)


def test_vat_is_removed_once_in_decimals(spark):
    df = spark.createDataFrame([(Decimal("495000.00"),), (Decimal("1400000.00"),)], "g decimal(20,2)")
    assert [r[0] for r in df.select(net_of_vat(F.col("g"))).collect()] == [Decimal("450000.00"), Decimal("1272727.27")]
    assert df.select(with_vat(F.col("g"), 0)).first()[0] == Decimal("544500.00")


@pytest.mark.parametrize(
    "day,version",
    [(dt.date(2020, 1, 9), "V2"), (dt.date(2020, 1, 10), "V3"), (dt.date(2022, 5, 11), "V3"), (dt.date(2022, 5, 12), "V4")],
)
def test_model_version(spark, day, version):
    assert spark.createDataFrame([(day,)], "d date").select(A.model_version(F.col("d"))).first()[0] == version


@pytest.mark.parametrize(
    "version,band,score,outside",
    [("V3", "B04", 650, False), ("V3", "B05", 650, False), ("V3", "B04", 651, True), ("V2", "B03", 574, True),
     ("V2", "B03", 575, False), ("V4", "CC", 625, True), ("V4", "CC", 626, False), ("V4", "B04", None, True),
     ("V4", "B09", 700, True)],
)
def test_band_ranges_allow_overlap(spark, version, band, score, outside):
    df = spark.createDataFrame([(version, band, score)], "v string, b string, s int")
    assert df.select(A.score_outside_band(F.col("v"), F.col("b"), F.col("s"))).first()[0] is outside


def test_attribution_windows(spark):
    rows = [("1", 90.5, "sms"), ("2", 90.6, "sms"), ("3", 60.9, "noscore"), ("4", 61.0, "noscore"),
            ("5", None, "sms"), ("6", 10.0, "other")]
    df = spark.createDataFrame(
        [(i, None, d, 1.0, None, 1.0, 1.1, s, dt.date(2023, 1, 1)) for i, d, s in rows],
        "lead_id string, phone_number string, no_of_days double, loan_amount double, disbursed_date timestamp, "
        "fee_non_vat double, fee_vat double, sheet string, statement_month date",
    )
    kept = {r["lead_id"]: r["days"] for r in disbursals_in_window_df(df).collect()}
    assert kept == {"1": 90, "3": 60}


def test_channel_rules(spark):
    rows = [(None, None), ("sms", "web_sms"), ("cold_call", "sms"), ("web_a", None), ("web_b", "web_sms"),
            ("other", "sms"), ("other", None)]
    df = spark.createDataFrame(rows, "s string, c string")
    got = df.select(A.channel_v1(F.col("s"), F.col("c")), A.channel_v2(F.col("s"), F.col("c"))).collect()
    assert [tuple(r) for r in got] == [
        ("sms", "SMS"), ("sms", "SMS"), (None, "ColdCall"), ("web_a", "WEB_A"), ("web_b", "WEB_SMS"),
        (None, "SMS"), (None, "NOT_NULL")]


def test_card_class_and_receiver(spark):
    df = spark.createDataFrame([("visa gold",), ("DIGITAL SILVER",), ("PLATINUM",)], "c string")
    assert [r[0] for r in df.select(A.card_class(F.col("c"))).collect()] == ["GOLD", "SILVER", "OTHER"]
    rec = spark.createDataFrame(
        [("tier_bank_ho", None), ("tier_bank", "CC GOLD"), ("tier_bank", "HQ UPL B05"), ("tier_bank", "UPL B03"),
         ("tier_bank", None)], "b string, c string")
    got = rec.select(A.offer_receiver(F.col("b"), F.col("c")), A.offer_product_type(F.col("c"))).collect()
    assert [tuple(r) for r in got] == [("HQ", "UPL"), ("HQ", "CC"), ("HQ", "UPL"), ("TP", "UPL"), ("TP", "UPL")]
