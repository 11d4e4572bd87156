"""Cross-job views against the jobs they summarise, sketches against exact answers,
and person links against a union-find over the same rows."""

import os

import pytest
from pyspark.sql import functions as F
from leadledger.plans import audits, close, leads, percentage
from leadledger.sources.tables import Tables


@pytest.fixture(scope="module")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_partner_month_totals_equal_the_ledgers(spark, sf001):
    t = Tables(spark, sf001)
    totals = {(r["partner"], r["period"]): r for r in close.partner_month_totals(spark, sf001).collect()}
    ledger = percentage.recon_percentage_loans_df(t.leads, t.loan_disbursals, None)
    by_month = ledger.groupBy("statement_month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("recomputed_fee").alias("fee"),
        F.count_if(F.col("status") == "unmatched").alias("ex")).collect()
    assert by_month
    for r in by_month:
        row = totals[("pct_lender", r["statement_month"])]
        assert (row["billed_rows"], row["fee"], row["exceptions"]) == (r["n"], r["fee"], r["ex"])
    periods = {p for _, p in totals}
    assert len(totals) == 4 * len(periods)


def test_lead_funnel_counts_every_sent_lead_once(spark, sf001):
    f = close.lead_funnel_by_month(spark, sf001)
    sent = spark.read.parquet(os.path.join(sf001, "leads.parquet")).filter("sent_at IS NOT NULL").count()
    agg = f.agg(F.sum("sent"), F.max(F.col("converted") <= F.col("sent")), F.max(F.col("prequalified") <= F.col("sent"))).first()
    assert agg[0] == sent and agg[1] and agg[2]


def test_approximate_distinct_and_quantiles_are_close(spark, sf001):
    approx = {(r["bank_code"], r["month"]): r for r in leads.approx_distinct_phones(spark, sf001).collect()}
    lp = leads.prepare_leads(Tables(spark, sf001).leads.filter("sent_at IS NOT NULL"))
    exact = lp.groupBy("bank_code", F.col("batch_month").alias("month")).agg(
        F.count_distinct("phone_number").alias("p"), F.count_distinct("nid").alias("n")).collect()
    for r in exact:
        a = approx[(r["bank_code"], r["month"])]
        assert abs(a["phones"] - r["p"]) <= 0.05 * r["p"] and abs(a["nids"] - r["n"]) <= 0.05 * r["n"]
    q = audits.approx_amount_quantiles(spark, sf001).collect()
    amounts = Tables(spark, sf001).loan_disbursals.distinct().filter("loan_amount > 0")
    groups = {}
    for r in amounts.select("statement_month", "loan_amount").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in q:
        if r["lender"] != "pct_lender":
            continue
        xs = sorted(groups[r["month"]])
        n = len(xs)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            lo = sum(1 for x in xs if x < r[name])
            hi = sum(1 for x in xs if x <= r[name])
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_common_ledger_is_the_union_of_the_three_lenders(spark, sf001, tmp_path):
    import datetime as dt

    from leadledger.plans import multichannel, tiered

    p = dt.date(2023, 7, 1)
    t = Tables(spark, sf001)
    common = close.common_loan_ledger(spark, sf001, period=p, path=str(tmp_path / "common"))
    by_bank = {r["bank_code"]: (r["n"], r["c"]) for r in common.groupBy("bank_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("commission").alias("c")).collect()}
    pct = percentage.recon_percentage_loans_df(t.leads, t.loan_disbursals, p).agg(
        F.count(F.lit(1)), F.sum("recomputed_fee")).first()
    mc = multichannel.recon_multichannel_df(t.leads, t.lead_feedback, t.disbursal_statement, p).filter(
        "source = 'disbursal'").agg(F.count(F.lit(1)), F.sum("fee")).first()
    tr = tiered.recon_tiered_products_df(t.leads, t.product_statement, p).filter("product_type = 'UPL'").agg(
        F.count(F.lit(1)), F.sum("net_fee")).first()
    assert by_bank["pct_lender"] == tuple(pct)
    assert by_bank["multi_lender"] == tuple(mc)
    assert by_bank["tier_bank"] == tuple(tr)
    unmatched = common.filter("lead_id IS NULL").select("disbursed_status").distinct().collect()
    assert [r[0] for r in unmatched] in ([], ["lead_not_found"])
