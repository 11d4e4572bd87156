"""Laws of the jobs that settle open points with partners."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import table, ts
from leadledger.functions.core import add_months
from leadledger.plans import audits, close, multichannel, percentage, tiered, unmatched
from leadledger.sources.tables import Tables


def test_history_equals_billing_month_after_month(spark, sf001, tmp_path):
    months = [add_months(dt.date(2022, 7, 1), k) for k in range(24)]
    loop = {r["card_no"]: r["period"] for r in close.append_billed_history(spark, sf001, months, str(tmp_path / "loop")).collect()}
    path = str(tmp_path / "history")
    first = close.dropoff_history_by_month(spark, sf001, path).collect()
    held = spark.read.parquet(path).collect()
    assert {r["card_no"]: r["period"] for r in held} == loop and len(held) == len(loop)
    assert sorted(close.dropoff_history_by_month(spark, sf001, path).collect()) == sorted(first)
    assert spark.read.parquet(path).count() == sum(r["cards"] for r in first) == len(loop)


def test_history_keeps_the_month_that_billed_a_card(spark, sf001, tmp_path):
    path, early = str(tmp_path / "history"), dt.date(2020, 1, 1)
    card = close.first_billings(Tables(spark, sf001)).orderBy("card_no").first()["card_no"]
    spark.createDataFrame([(card, early, Decimal(240000))], "card_no string, period date, fee decimal(20,2)").write.parquet(path)
    rows = {r["period"]: r["cards"] for r in close.dropoff_history_by_month(spark, sf001, path).collect()}
    assert rows[early] == 1


def feedback(spark, rows):
    return table(spark, "lead_feedback", [
        dict(lead_id=i, telco="telco_a", qualify=v, reason=why, month=dt.date(2023, m, 1)) for i, m, v, why in rows])


def test_corrections_of_restated_verdicts(spark):
    leads = table(spark, "leads", [
        dict(lead_id=k, bank_code="multi_lender", bound_code="MULTI01", created_at=ts(2023, 1, 1), was_sent=True, unique_token=str(k)) for k in range(1, 6)])
    rows = [("1", 1, "Y", None), (" 1.0", 2, "y ", None), ("2", 1, "Y", None), ("2", 2, "N", "late"), ("3", 1, "Y", None),
            ("4", 1, "Y", "a"), ("4", 1, "Y", "b"), ("5", 1, "N", None), ("5", 2, "Y", None), ("9", 1, "Y", None), ("x", 1, "Y", None)]
    none = table(spark, "disbursal_statement", [])
    found = [sorted(tuple(r) for r in multichannel.restated_verdict_corrections_df(leads, feedback(spark, order), none).collect())
             for order in (rows, rows[::-1] + rows[:1] * 2)]
    assert found[0] == found[1] == [
        (1, dt.date(2023, 2, 1), 2, Decimal(368000), Decimal(184000), Decimal(-184000)),
        (2, dt.date(2023, 2, 1), 1, Decimal(184000), Decimal(0), Decimal(-184000)),
        (4, dt.date(2023, 1, 1), 1, Decimal(368000), Decimal(184000), Decimal(-184000))]


def test_every_registration_and_loan_is_in_the_funnel(spark, sf001):
    funnel = audits.marketing_source_funnel(spark, sf001).collect()
    assert sum(r["registrations"] for r in funnel) == Tables(spark, sf001).registrations.count()
    assert sum(r["loans"] for r in funnel) == audits.attribute_lead_source(spark, sf001).filter("lead_source is not null").count() > 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_every_unmatched_row_has_one_reason(spark, folder, request):
    t = Tables(spark, request.getfixturevalue(folder))
    loans = percentage.recon_percentage_loans_df(t.leads, t.loan_disbursals, None).filter("status = 'unmatched'")
    contracts = tiered.recon_tiered_products_df(t.leads, t.product_statement, None).filter("sale_type = 'lead_not_found'")
    found = unmatched.explain_unmatched_contracts(spark, t.data_dir)
    key = lambda df: sorted(map(str, df.select("statement_month", "contract_no").collect()))
    assert key(found) == key(loans.select("statement_month", "contract_no").union(contracts.select("statement_month", "contract_no")))


def test_reasons_of_unmatched_contracts(spark):
    q = '{"is_qualified": true}'
    lead = lambda k, **more: dict(lead_id=k, created_at=ts(2023, 1, 1), was_sent=True, unique_token=str(k), **more)
    leads = [lead(1, bank_code="tier_bank", phone_number="01", sent_at=ts(2023, 1, 2), send_info="a", pre_scoring_data=q, other='{"id_card_number": "p1"}'),
             lead(2, bank_code="tier_bank", phone_number="01", sent_at=ts(2023, 1, 3), send_info="a", pre_scoring_data=q),
             lead(3, bank_code="tier_bank_ho", phone_number="03", sent_at=ts(2023, 1, 3)), lead(4, bank_code="tier_bank", phone_number="04"),
             lead(5, bank_code="card_bank", phone_number="05", sent_at=ts(2023, 1, 3)),
             # Made up: many leads of another partner on one phone, and one weak lead of the bank's own.
             *(lead(k, bank_code="card_bank", phone_number="06", sent_at=ts(2023, 1, 3)) for k in range(100, 400)), lead(6, bank_code="tier_bank", phone_number="06")]
    cases = {"a": (None, "p1"), "b": (" 03 ", None), "c": ("04", "p9"), "d": ("05", ""), "e": ("06", None), "f": ("", " "), "g": ("07", "p1")}
    t = Tables(spark, "")
    t._cache = {"leads": table(spark, "leads", leads), "product_statement": table(spark, "product_statement", [
        dict(contract_no=c, product_type="UPL", phone_number=p, national_id=n, introducer_fee=1.0, disbursed_date=dt.date(2023, 2, 1),
             statement_month=dt.date(2023, 2, 1)) for c, (p, n) in cases.items()])}
    assert {r["contract_no"]: r["reason"] for r in unmatched.unmatched_products(t).collect()} == {
        "a": "superseded", "b": "not_eligible", "c": "not_sent", "d": "other_partner", "e": "not_sent", "f": "unknown", "g": "superseded"}
