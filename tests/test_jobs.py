"""Reconciliation jobs on rows built here, covering the quirks each one must handle."""

import datetime as dt
from decimal import Decimal

from builders import table, ts
from leadledger.plans import cards, close, percentage, tiered
from leadledger.sources.tables import Tables

P = dt.date(2023, 6, 1)


def test_percentage_recon_match_reattribute_unmatched(spark):
    leads = table(spark, "leads", [
        # Matched, band agrees with the product.
        dict(lead_id=1, phone_number="0900000001", bank_code="pct_lender", score=600, sent_at=ts(2023, 5, 2, 23, 30),
             created_at=ts(2023, 5, 2), was_sent=True, unique_token="t1"),
        # Matched, band disagrees: moves to the phone's latest lead (3).
        dict(lead_id=2, phone_number="0900000002", bank_code="pct_lender", score=700, sent_at=ts(2023, 5, 3, 1),
             created_at=ts(2023, 5, 3), was_sent=True, unique_token="t2"),
        dict(lead_id=3, phone_number="0900000002", bank_code="pct_lender", score=-1, sent_at=ts(2023, 5, 20, 1),
             created_at=ts(2023, 5, 20), was_sent=True, unique_token="t3"),
        # Another partner's lead with the same id space never matches.
        dict(lead_id=4, phone_number="0900000004", bank_code="multi_lender", score=600, sent_at=ts(2023, 5, 4, 1),
             created_at=ts(2023, 5, 4), was_sent=True, unique_token="t4"),
        # Band disagrees but no phone: stays matched.
        dict(lead_id=5, phone_number=None, bank_code="pct_lender", score=None, score_range="560-589",
             sent_at=ts(2023, 5, 5, 1), created_at=ts(2023, 5, 5), was_sent=True, unique_token="t5"),
    ])
    stmt = table(spark, "loan_disbursals", [
        dict(lead_id="1.0", sent_date="2023-05-02 23:30:00", loan_amount=10_000_000.0, commission=500_000.0,
             product_name="PL LG TS 47", contract_no="A", statement_month=P),
        dict(lead_id=" 2 ", sent_date="2023-05-03 01:00:00", loan_amount=20_000_000.0, commission=1_000_000.0,
             product_name="PL LG TS 47", contract_no="B", statement_month=P),
        dict(lead_id=" 2 ", sent_date="2023-05-03 01:00:00", loan_amount=20_000_000.0, commission=1_000_000.0,
             product_name="PL LG TS 47", contract_no="B", statement_month=P),
        dict(lead_id="4", sent_date="2023-05-04 01:00:00", loan_amount=5_000_000.0, commission=0.0,
             product_name="PL LG TS 60", contract_no="C", statement_month=P),
        dict(lead_id="1", sent_date="2023-05-01 23:30:00", loan_amount=None, commission=1.0,
             product_name="PL LG TS 47", contract_no="D", statement_month=P),
        dict(lead_id="5", sent_date="2023-05-05 01:00:00", loan_amount=1_000_000.0, commission=50_000.0,
             product_name="PL LG TS 47", contract_no="E", statement_month=P),
    ])
    out = {r["contract_no"]: r for r in percentage.recon_percentage_loans_df(leads, stmt, P).collect()}
    assert len(out) == 5  # the repeated row B counts once
    assert (out["A"]["status"], out["A"]["band"], out["A"]["recomputed_fee"]) == ("matched", "VT47", Decimal("500000.00"))
    assert (out["B"]["status"], out["B"]["lead_id"], out["B"]["band"]) == ("reattributed", 3, "NO-SCORE")
    assert out["B"]["fee_rate"] == Decimal("0.012000") and out["B"]["recomputed_fee"] == Decimal("240000.00")
    assert out["B"]["variance"] == Decimal("-760000.00")
    assert (out["C"]["status"], out["C"]["lead_id"]) == ("unmatched", None)
    assert out["D"]["status"] == "unmatched" and out["D"]["recomputed_fee"] is None
    assert (out["E"]["status"], out["E"]["band"]) == ("matched", "VT60")


def test_card_lead_resolution_has_no_fallback(spark):
    leads = table(spark, "leads", [
        dict(lead_id=10, telco_lead_id=500, phone_number="0911111111", bank_code="card_bank", telco_code="telco_b",
             created_at=ts(2023, 1, 1), was_sent=True, unique_token="x"),
        dict(lead_id=11, phone_number="0922222222", bank_code="card_bank", telco_code="telco_a",
             created_at=ts(2023, 1, 1), was_sent=True, unique_token="y"),
        dict(lead_id=12, phone_number="0922222222", bank_code="card_bank", telco_code="telco_c",
             created_at=ts(2023, 1, 2), was_sent=True, unique_token="z"),
    ])
    apps = table(spark, "applications", [
        dict(application_id=1, lead_unique_token="a", lead_phone_number="0911111111", lead_created_at=ts(2023, 1, 1)),
        dict(application_id=2, lead_unique_token="b", lead_phone_number="0922222222", lead_created_at=ts(2023, 1, 1)),
        # Carries a carrier id that matches nothing: no fallback to its phone.
        dict(application_id=3, lead_unique_token="c", lead_phone_number="0922222222", lead_created_at=ts(2023, 1, 1)),
    ])
    offers = table(spark, "offers", [
        dict(offer_id=1, application_id=1, result='{"id": 1, "other": {"lead_id": 500}}', created_at=ts(2023, 1, 1)),
        dict(offer_id=2, application_id=3, result='{"id": 2, "other": {"lead_id": 999}}', created_at=ts(2023, 1, 1)),
        dict(offer_id=3, application_id=3, result='{"id": 3, "other": {"lead_id": 1000', created_at=ts(2023, 1, 1)),
    ])
    cards_df = table(spark, "cards", [
        dict(card_no=n, lead_unique_token=t, cif="c", card_category="GOLD", issued_at=ts(2023, 5, 1),
             active_at=ts(2023, 6, 3)) for n, t in [("K1", "a"), ("K2", "b"), ("K3", "c"), ("K4", "nobody")]
    ])
    out = {r["card_no"]: r for r in cards.recon_card_activation_df(apps, cards_df, offers, leads, P).collect()}
    assert (out["K1"]["lead_id"], out["K1"]["fee"]) == (10, Decimal("450000.00"))
    assert (out["K2"]["lead_id"], out["K2"]["telco_code"]) == (12, "telco_c")
    assert (out["K3"]["telco_lead_id"], out["K3"]["lead_id"], out["K3"]["fee"]) == (999, None, Decimal("0.00"))
    assert out["K4"]["application_id"] is None and out["K4"]["fee"] == Decimal("0.00")
    pairs = sorted((r["application_id"], r["lead_id"], r["method"])
                   for r in cards.resolve_card_leads_df(apps, offers, leads).collect())
    assert pairs == [(1, 10, "carrier_id"), (2, 11, "phone"), (2, 12, "phone"), (3, None, "carrier_id")]


def test_tiered_recon_waterfall_and_sale_type(spark):
    q = '{"is_qualified": true}'
    leads = table(spark, "leads", [
        dict(lead_id=1, phone_number="0933333333", bank_code="tier_bank", bound_code="UPL B04", score=600,
             sent_at=ts(2023, 5, 1), created_at=ts(2023, 5, 1), was_sent=True, send_info="b", unique_token="1",
             pre_scoring_data=q, other='{"id_card_number": "012345678901"}'),
        # Same phone, later day: the only eligible lead on that phone.
        dict(lead_id=2, phone_number="0933333333", bank_code="tier_bank", bound_code="CC GOLD", score=700,
             sent_at=ts(2023, 5, 9), created_at=ts(2023, 5, 9), was_sent=True, send_info="b", unique_token="2",
             pre_scoring_data=q),
        dict(lead_id=3, phone_number="0944444444", bank_code="tier_bank_ho", bound_code="UPL B05", score=700,
             sent_at=ts(2023, 5, 2), created_at=ts(2023, 5, 2), was_sent=True, send_info="b", unique_token="3",
             pre_scoring_data=q, other='{"id_card_number": "099999999999"}'),
        # Not pre-qualified: never eligible.
        dict(lead_id=4, phone_number="0955555555", bank_code="tier_bank", bound_code="UPL B03", score=600,
             sent_at=ts(2023, 5, 2), created_at=ts(2023, 5, 2), was_sent=True, send_info="b", unique_token="4",
             pre_scoring_data='{"is_qualified": false}'),
    ])
    stmt = table(spark, "product_statement", [
        dict(contract_no="L1", product_type="UPL", phone_number=" 0933333333 ", national_id="", score_band="B04",
             disbursed_date=dt.date(2023, 6, 2), loan_amount=43_000_000.0, introducer_fee=1_400_000.0, statement_month=P),
        dict(contract_no="L2", product_type="UPL", phone_number="0900000000", national_id="099999999999",
             score_band="B05", disbursed_date=dt.date(2023, 6, 2), loan_amount=65_000_001.0,
             introducer_fee=1_800_000.0, statement_month=P),
        dict(contract_no="L3", product_type="CC", phone_number="0955555555", national_id=None, score_band=None,
             disbursed_date=dt.date(2023, 6, 2), card_limit=10e6, introducer_fee=495_000.0, statement_month=P),
    ])
    out = {r["contract_no"]: r for r in tiered.recon_tiered_products_df(leads, stmt, P).collect()}
    assert (out["L1"]["lead_id"], out["L1"]["match_tier"], out["L1"]["sale_type"]) == (2, "phone", "cross_sale")
    assert out["L1"]["gross_fee"] == Decimal("1400000.00") and out["L1"]["net_fee"] == Decimal("1272727.27")
    assert (out["L2"]["lead_id"], out["L2"]["match_tier"], out["L2"]["sale_type"]) == (3, "nid", "direct_sale")
    assert out["L2"]["gross_fee"] == Decimal("2000000.00") and out["L2"]["variance"] == Decimal("200000.00")
    assert (out["L3"]["lead_id"], out["L3"]["match_tier"], out["L3"]["sale_type"]) == (None, "none", "lead_not_found")


def test_monthly_close_resumes_and_publishes_once(spark, sf001, tmp_path):
    path = str(tmp_path / "close")
    first = close.run_monthly_close(spark, sf001, period=P, path=path, stop_after=3)
    assert first.count() == 3
    done = {r["job"]: r["rows"] for r in close.run_monthly_close(spark, sf001, period=P, path=path).collect()}
    assert len(done) == len(close.CLOSE_JOBS)
    again = {r["job"]: r["rows"] for r in close.run_monthly_close(spark, sf001, period=P, path=path).collect()}
    assert again == done
    t = Tables(spark, sf001)
    for job in close.CLOSE_JOBS:
        published = spark.read.parquet(f"{path}/{job}").filter(f"period = '{P}'")
        assert published.count() == done[job] == close.build_close_job(t, job, P).count()


def test_dropoff_history_bills_each_card_once(spark, sf001, tmp_path):
    path = str(tmp_path / "hist")
    months = [dt.date(2023, 9, 1), dt.date(2023, 10, 1), dt.date(2023, 10, 1), dt.date(2023, 11, 1)]
    hist = close.append_billed_history(spark, sf001, periods=months, path=path)
    rows = hist.collect()
    assert len(rows) == len({r["card_no"] for r in rows})
    t = Tables(spark, sf001)
    single = set()
    for p in sorted(set(months)):
        single |= {r["card_no"] for r in cards.recon_dropoff_df(t.applications, t.cards, t.pushes, p).collect()}
    assert {r["card_no"] for r in rows} == single


def test_published_dropoff_ledger_leaves_out_cards_of_earlier_months_only(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(close, "CLOSE_JOBS", {"recon_dropoff": close.CLOSE_JOBS["recon_dropoff"]})
    t = Tables(spark, sf001)
    billed = cards.recon_dropoff_df(t.applications, t.cards, t.pushes, None).orderBy("period", "card_no").collect()
    month = max({r["period"] for r in billed}, key=lambda p: sum(r["period"] == p for r in billed))
    before, same, *others = [r for r in billed if r["period"] == month]
    # Made up for the test: the first card was billed a month before its issue date was restated.
    earlier = (month - dt.timedelta(days=1)).replace(day=1)
    rows = [(r["card_no"], r["application_id"], p, r["fee"]) for r, p in ((before, earlier), (same, month))]
    path = str(tmp_path / "close")
    spark.createDataFrame(rows, "card_no string, application_id long, period date, fee decimal(20,2)").write.parquet(
        f"{path}/dropoff_history")
    close.run_monthly_close(spark, sf001, period=month, path=path)
    published = spark.read.parquet(f"{path}/recon_dropoff").collect()
    assert {r["card_no"] for r in published} == {r["card_no"] for r in (same, *others)}
    history = spark.read.parquet(f"{path}/dropoff_history").groupBy("card_no").count().collect()
    assert {r["card_no"]: r["count"] for r in history} == {r["card_no"]: 1 for r in (before, same, *others)}
