"""Reports and invoices that go to partners, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import table, ts
from leadledger.plans import cards, multichannel, statements
from leadledger.sources.tables import SCHEMAS, Tables

P = dt.date(2023, 6, 1)


def tables(spark, **rows):
    t = Tables(spark, "")
    t._cache = {name: table(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return t


def lead(k, bank, **more):
    return dict(lead_id=k, bank_code=bank, created_at=ts(2023, 5, 1), was_sent=True, unique_token=str(k), **more)


def test_carrier_report(spark):
    sms = '{"sender": "sms"}'
    t = tables(spark, leads=[
        lead(1, "multi_lender", telco_code="telco_b", bound_code="MULTI01", score_range="500-549", other=sms, sent_at=ts(2023, 5, 31, 23)),
        lead(2, "multi_lender", telco_code="telco_b", bound_code="MULTI03", other=sms), lead(3, "pct_lender", sent_at=ts(2023, 5, 2))],
        lead_feedback=[dict(lead_id=i, telco="telco_b", qualify=v, reason="r", month=m) for i, v, m in [
            ("1.0", " n", P), ("1", "Y", dt.date(2023, 4, 1)), ("1", "N", dt.date(2023, 5, 1)), ("2", "y", P), ("3", None, P), ("77", "N", P), ("x", "N", P)]],
        disbursal_statement=[dict(lead_id="1", disbursed_date=d, loan_amount=a, sheet="sms", statement_month=P) for d, a in [
            (ts(2023, 6, 3), 9e6), (ts(2023, 6, 5, 23), 1e6), (ts(2023, 6, 5, 23), 2e6)]])
    rows = {r["lead_id"]: r for r in multichannel.carrier_feedback_report_df(t.leads, t.lead_feedback, t.disbursal_statement, P).collect()}
    assert set(rows) == {1, 2, 3, 77, None}  # rows without a lead of ours are reported too
    one = rows[1]
    assert (one["score_range"], one["received_date"], one["old_qualified"], one["phone_number"]) == ("[600-629]", dt.date(2023, 5, 31), "N", "1")
    assert (one["qualified"], one["change_reason"], one["disbursed_date"], one["loan_amount"]) == ("Y", "disbursed", dt.date(2023, 6, 5), Decimal(2000000))
    assert (rows[2]["score_range"], rows[2]["qualified"], rows[2]["received_date"]) == ("other", "Y", None)
    assert (rows[3]["score_range"], rows[3]["received_date"]) == (None, dt.date(2023, 5, 2))
    assert (rows[77]["score_range"], rows[77]["received_date"], rows[77]["qualified"]) == (None, None, "N")


def test_activated_cards_take_only_the_card_partners_leads(spark):
    t = tables(spark, leads=[lead(1, "card_bank", telco_lead_id=5, phone_number="01", telco_code="telco_a"),
                             lead(2, "pct_lender", telco_lead_id=5, phone_number="01", telco_code="telco_b")],
               applications=[dict(application_id=1, lead_unique_token="a", lead_phone_number="01", lead_created_at=ts(2023, 5, 1))],
               offers=[dict(offer_id=1, application_id=1, result='{"other": {"lead_id": 5}}', created_at=ts(2023, 5, 1))],
               cards=[dict(card_no="K", lead_unique_token="a", cif="c", card_category="GOLD", active_at=ts(2023, 6, 3))])
    row, = cards.recon_card_activation_df(t.applications, t.cards, t.offers, t.leads, P).collect()
    assert (row["lead_id"], row["fee"]) == (1, Decimal(300000))


def test_statements_end_with_their_footer(spark, sf001, tmp_path):
    path = str(tmp_path / "statements")
    for month in (P, dt.date(2019, 1, 1)):  # the second has no lines
        closing = statements.partner_statement_footer_by_partner(spark, sf001, month, path).collect()
        written = spark.read.parquet(path).filter(F.col("period") == F.lit(month)).collect()
        assert len(closing) == 12
        for partner in statements.PARTNERS:
            rows = sorted((r for r in written if r["partner"] == partner), key=lambda r: r["line_no"])
            foot = sorted((r for r in closing if r["partner"] == partner), key=lambda r: r["line_no"])
            assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1)) and foot[0]["detail_lines"] == len(rows) - 3
            assert [(r["label"], r["price"]) for r in rows[-3:]] == [(r["label"], r["price"]) for r in foot]
            assert sum(r["price"] or 0 for r in rows[:-3]) == foot[0]["price"]


def test_dropoff_bills_against_the_history(spark, sf001, tmp_path):
    path, month = str(tmp_path / "history"), dt.date(2023, 10, 1)
    first = cards.recon_dropoff(spark, sf001, month, path).collect()
    assert sorted(cards.recon_dropoff(spark, sf001, month, path).collect()) == sorted(first)
    assert spark.read.parquet(path).count() == len(first) > 0
    # Made up for the test: one card was billed a month before.
    card, early = first[0]["card_no"], str(tmp_path / "early")
    spark.createDataFrame([(card, dt.date(2023, 9, 1), Decimal(240000))], "card_no string, period date, fee decimal(20,2)").write.parquet(early)
    assert {r["card_no"] for r in cards.recon_dropoff(spark, sf001, month, early).collect()} == {r["card_no"] for r in first} - {card}
