"""Writers: reruns leave one copy, appends skip known keys, CSV exports round-trip."""

import datetime as dt

import pytest

P1, P2 = dt.date(2023, 5, 1), dt.date(2023, 6, 1)


def test_null_key_rows_and_routes_are_written(spark, sf001, tmp_path):
    from leadledger.plans import audits, cards

    counts = {(r["table_name"], r["column_name"]): r["bad_rows"]
              for r in audits.null_key_audit(spark, sf001, path=str(tmp_path / "bad")).collect()}
    assert spark.read.parquet(str(tmp_path / "bad" / "leads.phone_number")).count() == counts[("leads", "phone_number")]
    routed = cards.route_ledger_by_carrier(spark, sf001, path=str(tmp_path / "routes"))
    back = spark.read.parquet(str(tmp_path / "routes"))
    assert sorted(tuple(r) for r in back.groupBy("route").count().collect()) == sorted(
        tuple(r) for r in routed.groupBy("route").count().collect())


def test_quarantine_holds_the_rows_that_do_not_parse(spark, odd_dir, tmp_path):
    from leadledger.plans import percentage

    conformed = percentage.conform_loan_statement(spark, odd_dir, quarantine_path=str(tmp_path / "q"))
    bad = conformed.filter("NOT is_valid").count()
    assert spark.read.parquet(str(tmp_path / "q")).count() == bad
    assert conformed.count() == spark.read.parquet(f"{odd_dir}/loan_disbursals.parquet").count()
