"""Physical plans: no cartesian products or Python workers in the jobs, and pruned scans."""

import pytest

from leadledger.plans import cards, close, esign, multichannel, percentage, tiered


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    percentage.recon_percentage_loans, multichannel.recon_multichannel, tiered.recon_tiered_products,
    cards.recon_card_activation, cards.recon_card_issuance, cards.recon_dropoff, cards.recon_minimum_fee_cohort,
    esign.recon_esign, close.partner_month_totals, close.lead_funnel_by_month, cards.resolve_card_leads,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_lead_scan_is_pruned_and_filtered(spark, sf001):
    df = percentage.recon_percentage_loans(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    lead_scans = [ln for ln in text.splitlines() if "leads.parquet" in ln]
    assert lead_scans
    for ln in lead_scans:
        assert "pre_scoring_data" not in ln and "unique_token" not in ln
        assert "EqualTo(bank_code,pct_lender)" in ln
