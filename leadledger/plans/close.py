"""Month-end close: publishing, backfills, cross-partner ledgers and totals.

Every writer here is idempotent.  A month is published by dynamic partition
overwrite; histories grow by anti-join appends; the monthly close records
each finished job in a manifest so a restarted run skips what is done.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions.core import MONEY, add_months, canonical_id, utc_month, with_vat
from ..sources.sinks import (
    append_new_keys, read_csv_by_period, replace_period, replace_periods, table_exists, write_csv_by_period,
)
from ..sources.storage import work_dir
from ..sources.tables import Tables
from . import cards, esign, multichannel, percentage, tiered
from .leads import prepare_leads
from .periods import resolve


# ---------------------------------------------------------------- percentage-lender publishing

def percentage_ledger_all_months(t: Tables) -> DataFrame:
    """The percentage-fee ledger of every statement month in one pass, with its period."""
    return percentage.recon_percentage_loans_df(t.leads, t.loan_disbursals, None).withColumn(
        "period", F.col("statement_month")
    )


def backfill_ledgers(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the percentage-fee ledger of every statement month as one table partitioned by period."""
    t = Tables(spark, data_dir)
    out = path or work_dir(spark, "percentage_ledger")
    cols = ["period", "contract_no", "lead_id", "band", "fee_rate", "recomputed_fee", "variance", "status"]
    replace_periods(percentage_ledger_all_months(t).select(*cols), out)
    return spark.read.parquet(out).select(*cols)


def publish_period_report(spark: SparkSession, data_dir: str, period=None, path: str | None = None,
                          runs: int = 2) -> DataFrame:
    """Create or replace one month's report in a period-partitioned table; by default
    the month is published twice to show a rerun leaves a single copy."""
    t = Tables(spark, data_dir)
    p = resolve(t, period)
    out = path or work_dir(spark, "percentage_report")
    cols = ["period", "contract_no", "lead_id", "recomputed_fee", "status"]
    for _ in range(runs):
        ledger = percentage.recon_percentage_loans_df(t.leads, t.loan_disbursals, p)
        replace_period(ledger.select(*cols[1:]), out, p)
    return spark.read.parquet(out).filter(F.col("period") == F.lit(p)).select(*cols)


def export_monthly_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export each statement month's ledger as headed CSV, one folder per month, and read it back."""
    t = Tables(spark, data_dir)
    out = path or work_dir(spark, "percentage_csv")
    cols = ["period", "contract_no", "lead_id", "recomputed_fee", "status"]
    ledger = percentage_ledger_all_months(t).select(*cols)
    months = [r[0] for r in t.loan_disbursals.select("statement_month").distinct().collect() if r[0] is not None]
    write_csv_by_period(ledger, out, months)
    back = read_csv_by_period(spark, out, "contract_no STRING, lead_id BIGINT, recomputed_fee DECIMAL(20,2), status STRING")
    return back.select(*cols)


# ---------------------------------------------------------------- drop-off history

def append_billed_history(spark: SparkSession, data_dir: str, periods: list | None = None,
                          path: str | None = None) -> DataFrame:
    """Run drop-off billing for a sequence of months (repeats allowed) and append each
    month's cards to the billed history; a card is billed once, in its first period."""
    t = Tables(spark, data_dir)
    if periods is None:
        last = resolve(t, None)
        periods = [add_months(last, -2), add_months(last, -1), last, last]
    out = path or work_dir(spark, "dropoff_history")
    for p in periods:
        p = resolve(t, p)
        history = spark.read.parquet(out) if table_exists(spark, out) else None
        month = cards.recon_dropoff_df(t.applications, t.cards, t.pushes, p, history)
        append_new_keys(month.select("card_no", "period", "fee"), out, ["card_no"])
    return spark.read.parquet(out).select("card_no", "period", "fee")


def first_billings(t: Tables) -> DataFrame:
    """(card_no, period, fee) of every card ever billed for drop-off recovery, under the month that bills it first: what
    billing month after month would leave in the history, found in one aggregate."""
    billed = cards.recon_dropoff_df(t.applications, t.cards, t.pushes, None)
    return billed.groupBy("card_no").agg(F.min("period").alias("period"), F.max("fee").alias("fee"))


def dropoff_history_by_month(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cards billed for drop-off recovery per billing month, how many of them were activated, and the fee.

    The billed history is kept as a table at `path`: cards that it lacks are added, and those it holds keep their
    month, so running it again changes nothing."""
    t = Tables(spark, data_dir)
    out = path or work_dir(spark, "dropoff_history")
    append_new_keys(first_billings(t), out, ["card_no"])
    active = t.cards.filter(F.col("active_at").isNotNull()).select("card_no", F.lit(1).alias("active")).distinct()
    return spark.read.parquet(out).join(active, "card_no", "left").groupBy("period").agg(
        F.count("*").alias("cards"), F.count("active").alias("active_cards"), F.sum("fee").cast(MONEY).alias("fee"))


# ---------------------------------------------------------------- common ledger

def common_loan_ledger_df(t: Tables, period: _dt.date | None) -> DataFrame:
    """One disbursal ledger across the three lenders (all months when period is None)."""
    leads = prepare_leads(t.leads, ["nid", "channel_v2"]).select(
        F.col("lead_id").alias("_lid"), F.col("phone_number").alias("_lphone"), F.col("nid").alias("_lnid"),
        F.col("channel_v2").alias("_lchannel"), F.col("telco_code").alias("_ltelco"),
    )
    pct = percentage.recon_percentage_loans_df(t.leads, t.loan_disbursals, period).select(
        F.lit(rules.PCT_LENDER).alias("bank_code"), "lead_id", F.lit(None).cast("string").alias("stmt_phone"),
        "loan_amount", F.try_to_date(F.col("disbursed_date"), "yyyy-MM-dd").alias("disbursed_date"), "fee_rate",
        F.col("recomputed_fee").alias("commission"), F.col("statement_month").alias("period"),
    )
    mc = multichannel.recon_multichannel_df(t.leads, t.lead_feedback, t.disbursal_statement, period).filter(
        F.col("source") == "disbursal"
    )
    rate = F.when(F.col("loan_amount") != 0, F.bround(F.col("fee") / F.col("loan_amount"), 6))
    mc = mc.select(
        F.lit(rules.MULTI_LENDER).alias("bank_code"), "lead_id", F.lit(None).cast("string").alias("stmt_phone"),
        "loan_amount", "disbursed_date", rate.cast("decimal(9,6)").alias("fee_rate"),
        F.col("fee").alias("commission"), "period",
    )
    tr = tiered.recon_tiered_products_df(t.leads, t.product_statement, period).filter(
        F.col("product_type") == "UPL"
    ).select(
        F.lit(rules.TIER_BANK).alias("bank_code"), "lead_id", F.trim("phone_number").alias("stmt_phone"),
        "loan_amount", "disbursed_date", F.lit(None).cast("decimal(9,6)").alias("fee_rate"),
        F.col("net_fee").alias("commission"), F.col("statement_month").alias("period"),
    )
    u = pct.unionByName(mc).unionByName(tr)
    j = u.join(leads, u["lead_id"] == leads["_lid"], "left")
    return j.select(
        "bank_code", "lead_id", F.coalesce("_lphone", "stmt_phone").alias("phone_number"),
        F.col("_lchannel").alias("channel"), F.col("_lnid").alias("nid"), F.col("_ltelco").alias("telco_code"),
        F.col("loan_amount").cast(MONEY).alias("loan_amount"), "disbursed_date", "fee_rate",
        F.col("commission").cast(MONEY).alias("commission"),
        F.when(F.col("lead_id").isNotNull(), F.lit("matched")).otherwise(F.lit("lead_not_found")).alias(
            "disbursed_status"
        ),
        "period",
    )


COMMON_COLUMNS = ["bank_code", "lead_id", "phone_number", "channel", "nid", "telco_code", "loan_amount",
                  "disbursed_date", "fee_rate", "commission", "disbursed_status"]


def common_loan_ledger(spark: SparkSession, data_dir: str, period=None, path: str | None = None) -> DataFrame:
    """The common disbursal ledger of the three lenders for a month, published (replacing an
    earlier run of that month) and read back."""
    t = Tables(spark, data_dir)
    p = resolve(t, period)
    out = path or work_dir(spark, "common_loan_ledger")
    replace_period(common_loan_ledger_df(t, p).drop("period"), out, p)
    return spark.read.parquet(out).filter(F.col("period") == F.lit(p)).select(*COMMON_COLUMNS)


# ---------------------------------------------------------------- cross-partner totals

def partner_ledgers(t: Tables) -> DataFrame:
    """(partner, period, lead_id, fee, exception) for every billed row of every job and month."""
    pct = percentage.recon_percentage_loans_df(t.leads, t.loan_disbursals, None).select(
        F.lit(rules.PCT_LENDER).alias("partner"), F.col("statement_month").alias("period"), "lead_id",
        F.col("recomputed_fee").alias("fee"), (F.col("status") == "unmatched").alias("exception"),
    )
    mc = multichannel.recon_multichannel_df(t.leads, t.lead_feedback, t.disbursal_statement, None).select(
        F.lit(rules.MULTI_LENDER).alias("partner"), "period", "lead_id", "fee",
        F.col("lead_id").isNull().alias("exception"),
    )
    tr = tiered.recon_tiered_products_df(t.leads, t.product_statement, None).select(
        F.lit(rules.TIER_BANK).alias("partner"), F.col("statement_month").alias("period"), "lead_id",
        F.col("net_fee").alias("fee"), (F.col("sale_type") == "lead_not_found").alias("exception"),
    )
    act = cards.recon_card_activation_df(t.applications, t.cards, t.offers, t.leads, None).select(
        F.lit(rules.CARD_BANK).alias("partner"), "period", "lead_id", "fee",
        F.col("lead_id").isNull().alias("exception"),
    )
    iss = cards.recon_card_issuance_df(t.applications, t.cards, t.leads, None).select(
        F.lit(rules.CARD_BANK).alias("partner"), "period", "lead_id", F.col("commission").alias("fee"),
        F.col("lead_id").isNull().alias("exception"),
    )
    drop = cards.recon_dropoff_df(t.applications, t.cards, t.pushes, None).select(
        F.lit(rules.CARD_BANK).alias("partner"), "period", F.lit(None).cast("bigint").alias("lead_id"), "fee",
        F.lit(False).alias("exception"),
    )
    return pct.unionByName(mc).unionByName(tr).unionByName(act).unionByName(iss).unionByName(drop)


PARTNERS = (rules.PCT_LENDER, rules.MULTI_LENDER, rules.TIER_BANK, rules.CARD_BANK)


def partner_month_totals_df(t: Tables) -> DataFrame:
    rows = partner_ledgers(t).filter(F.col("period").isNotNull())
    g = rows.groupBy("partner", "period").agg(
        F.count(F.lit(1)).alias("billed_rows"), F.coalesce(F.sum("fee"), F.lit(0)).cast(MONEY).alias("fee"),
        F.count_if(F.col("exception")).alias("exceptions"),
    )
    # Every month of a statement or of card activity, billed or not, for every partner: a generated grid, not a join.
    months = [t.loan_disbursals.select("statement_month"), t.lead_feedback.select("month"),
              t.disbursal_statement.select("statement_month"), t.product_statement.select("statement_month"),
              *[t.cards.select(utc_month(c)) for c in ("issued_at", "active_at")]]
    periods = reduce(DataFrame.union, [m.toDF("period").distinct() for m in months]).dropna().distinct()
    grid = periods.select(
        "period", F.explode(F.array(*[F.lit(p) for p in PARTNERS])).alias("partner")
    )
    j = grid.join(g, ["partner", "period"], "left")
    return j.select(
        "partner", "period", F.coalesce("billed_rows", F.lit(0)).alias("billed_rows"),
        F.coalesce("fee", F.lit(0)).cast(MONEY).alias("fee"),
        with_vat(F.coalesce("fee", F.lit(0)), 0).alias("fee_with_vat"),
        F.coalesce("exceptions", F.lit(0)).alias("exceptions"),
    )


def partner_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and exceptions per partner and billing month across all reconciliations."""
    return partner_month_totals_df(Tables(spark, data_dir))


def lead_funnel_by_month_df(t: Tables) -> DataFrame:
    """Per partner and send month: sent, pre-qualified, fed back qualified, converted and billed."""
    sent = prepare_leads(t.leads.filter(F.col("sent_at").isNotNull()), ["batch_month", "qualified"]).select(
        "lead_id", "bank_code", "batch_month", "qualified", "unique_token"
    )
    fed = multichannel.latest_feedback_per_lead_df(t.lead_feedback).filter(F.col("qualified")).select(
        F.col("lead_id").alias("_fid"), F.lit(True).alias("_fed")
    )
    by_id = (
        t.loan_disbursals.select(canonical_id("lead_id").alias("_cid"))
        .unionByName(t.disbursal_statement.select(canonical_id("lead_id").alias("_cid")))
        .unionByName(tiered.match_by_phone_then_nid_df(t.leads, t.product_statement).select(F.col("lead_id").alias("_cid")))
        .filter(F.col("_cid").isNotNull()).distinct()
        .withColumn("_conv_id", F.lit(True))
    )
    carded = t.applications.select("lead_unique_token").join(
        t.cards.select("lead_unique_token"), "lead_unique_token", "left_semi"
    ).distinct().select(F.col("lead_unique_token").alias("_tok"), F.lit(True).alias("_conv_card"))
    billed = partner_ledgers(t).filter(F.col("lead_id").isNotNull()).groupBy(F.col("lead_id").alias("_bid")).agg(
        F.sum("fee").alias("_fee")
    )
    j = (
        sent.join(fed, sent["lead_id"] == fed["_fid"], "left")
        .join(by_id, sent["lead_id"] == by_id["_cid"], "left")
        .join(carded, sent["unique_token"] == carded["_tok"], "left")
        .join(billed, sent["lead_id"] == billed["_bid"], "left")
    )
    converted = F.coalesce(F.col("_conv_id"), F.lit(False)) | F.coalesce(F.col("_conv_card"), F.lit(False))
    return j.groupBy("bank_code", F.col("batch_month").alias("month")).agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(F.col("qualified")).alias("prequalified"),
        F.count_if(F.coalesce(F.col("_fed"), F.lit(False))).alias("fed_back_qualified"),
        F.count_if(converted).alias("converted"),
        F.coalesce(F.sum("_fee"), F.lit(0)).cast(MONEY).alias("billed_fee"),
    )


def lead_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead funnel per partner and send month, from sending to billing."""
    return lead_funnel_by_month_df(Tables(spark, data_dir))


# ---------------------------------------------------------------- the monthly close

# Each job: how to build its full ledger for a month, and the columns it publishes.
CLOSE_JOBS = {
    "recon_percentage_loans": (lambda t, p: percentage.recon_percentage_loans_df(t.leads, t.loan_disbursals, p),
                               percentage.LEDGER_COLUMNS),
    "recon_multichannel": (lambda t, p: multichannel.recon_multichannel_df(
        t.leads, t.lead_feedback, t.disbursal_statement, p), multichannel.LEDGER_COLUMNS),
    "recon_tiered_products": (lambda t, p: tiered.recon_tiered_products_df(t.leads, t.product_statement, p),
                              tiered.LEDGER_COLUMNS),
    "recon_card_activation": (lambda t, p: cards.recon_card_activation_df(
        t.applications, t.cards, t.offers, t.leads, p), cards.ACTIVATION_COLUMNS),
    "recon_minimum_fee_cohort": (lambda t, p: cards.recon_minimum_fee_cohort_df(t.applications, t.cards, p),
                                 ["lead_month", "activation_month", "leads", "activated", "rate"]),
    "recon_card_issuance": (lambda t, p: cards.recon_card_issuance_df(t.applications, t.cards, t.leads, p),
                            ["card_no", "lead_unique_token", "application_id", "lead_id", "card_class", "channel",
                             "issued_date", "commission"]),
    "recon_dropoff": (lambda t, p: cards.recon_dropoff_df(t.applications, t.cards, t.pushes, p),
                      ["card_no", "application_id", "issued_date", "fee"]),
    "recon_esign": (lambda t, p: esign.recon_esign_df(t.esignatures, t.vendor_signatures, p),
                    ["phone_number", "side", "our_count", "their_count", "reason"]),
}


def build_close_job(t: Tables, job: str, period: _dt.date) -> DataFrame:
    """The published rows of one close job for a month."""
    build, columns = CLOSE_JOBS[job]
    return build(t, period).select(*columns)


def _percentage_extras(t: Tables, p: _dt.date, ledger: DataFrame) -> dict[str, DataFrame]:
    stmt = t.loan_disbursals.filter(F.col("statement_month") == F.lit(p))
    return {
        "quarantine": percentage.conform_loan_statement_df(stmt).filter(~F.col("is_valid")),
        "unmatched": ledger.filter(F.col("status") == "unmatched").select(*percentage.LEDGER_COLUMNS),
        "band_summary": percentage.fee_variance_df(ledger),
    }


def _multichannel_extras(t: Tables, p: _dt.date, ledger: DataFrame) -> dict[str, DataFrame]:
    unknown = multichannel.unknown_statement_leads_df(
        t.leads, t.loan_disbursals.limit(0), t.lead_feedback, t.disbursal_statement
    ).filter(F.col("month") == F.lit(p))
    return {
        "unknown_ids": unknown,
        "duplicate_ids": multichannel.duplicate_statement_rows_df(t.lead_feedback, p),
        "carrier_report": multichannel.carrier_feedback_report_df(t.leads, t.lead_feedback, t.disbursal_statement, p),
        "fee_summary": multichannel.multichannel_fee_summary_df(ledger),
    }


def _tiered_extras(t: Tables, p: _dt.date, ledger: DataFrame) -> dict[str, DataFrame]:
    per = ledger.groupBy("statement_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lead_id").isNull()).alias("unmatched")
    )
    rate = F.bround(F.col("unmatched").cast("decimal(20,0)") / F.col("rows"), 6).cast("decimal(9,6)")
    return {
        "unmatched_rate": per.select("statement_month", "rows", "unmatched", rate.alias("rate"),
                                     (rate < F.lit(rules.UNMATCHED_RATE_LIMIT)).alias("passed")),
        "band_violations": tiered.band_violations_df(ledger),
        "fee_summary": tiered.tiered_fee_summary_df(ledger),
    }


def _activation_extras(t: Tables, p: _dt.date, ledger: DataFrame) -> dict[str, DataFrame]:
    return {
        "missing_keys": ledger.filter(F.col("lead_id").isNull() | F.col("lead_phone_number").isNull())
        .select(*cards.ACTIVATION_COLUMNS, "lead_phone_number"),
        "gateway_trace": cards.trace_gateway_ids_df(t.gateway_requests, t.leads, t.offers).join(
            ledger.select("telco_lead_id").distinct(), "telco_lead_id", "left_semi"),
        "by_carrier": cards.route_ledger_by_carrier_df(ledger),
        "cycle_summary": cards.activation_cycle_summary_df(ledger),
    }


# Side outputs of each job, derived from its full ledger for the month.
CLOSE_EXTRAS = {
    "recon_percentage_loans": _percentage_extras,
    "recon_multichannel": _multichannel_extras,
    "recon_tiered_products": _tiered_extras,
    "recon_card_activation": _activation_extras,
    "recon_minimum_fee_cohort": lambda t, p, ledger: {
        "excluded_but_activated": cards.excluded_but_activated_df(t.applications, t.cards)},
    "recon_card_issuance": lambda t, p, ledger: {"summary": cards.card_issuance_summary_df(ledger)},
    "recon_esign": lambda t, p, ledger: {
        "one_sided_duplicates": esign.one_sided_duplicates_df(t.esignatures, t.vendor_signatures, p),
        "monthly_counts": esign.esign_monthly_counts_df(t.esignatures, t.vendor_signatures),
    },
}


def run_monthly_close(spark: SparkSession, data_dir: str, period=None, path: str | None = None,
                      stop_after: int | None = None) -> DataFrame:
    """Run every partner reconciliation for one month and publish each output once.

    Each job's output goes to `<path>/<job>` as the period's partition, and its side
    outputs (quarantine, exceptions, summaries) to `<path>/<job>__<name>`, each
    replacing an earlier copy of the period.  Completion is recorded per (job, period)
    in `<path>/_manifest` after all of a job's outputs are written; a rerun or a
    resumed run skips recorded jobs and redoes a job that stopped half-way, which is
    safe because every write replaces its period.  The drop-off job also appends its
    cards to `<path>/dropoff_history`, billing each card once.  `stop_after` stops after
    that many newly published jobs, to exercise a resume."""
    t = Tables(spark, data_dir)
    p = resolve(t, period)
    out = path or work_dir(spark, "monthly_close")
    manifest = f"{out}/_manifest"
    done = set()
    if table_exists(spark, manifest):
        done = {r["job"] for r in spark.read.parquet(manifest).filter(F.col("period") == F.lit(p)).collect()}
    history = f"{out}/dropoff_history"
    published = 0
    for job, (build, columns) in CLOSE_JOBS.items():
        if job in done:
            continue
        if stop_after is not None and published >= stop_after:
            break
        # The month's ledger feeds the published table and every side output: it is
        # kept in memory (spilling to disk) while they are written, then released.
        ledger = build(t, p)
        if job == "recon_dropoff" and table_exists(spark, history):
            ledger = cards.without_billed(ledger, spark.read.parquet(history), p)
        ledger = ledger.persist()
        try:
            target = replace_period(ledger.select(*columns), f"{out}/{job}", p)
            rows = spark.read.parquet(target).count()
            for name, side in CLOSE_EXTRAS.get(job, lambda t, p, ledger: {})(t, p, ledger).items():
                replace_period(side, f"{out}/{job}__{name}", p)
            if job == "recon_dropoff":
                append_new_keys(ledger.select("card_no", "application_id", "period", "fee"), history, ["card_no"])
        finally:
            ledger.unpersist()
        # Recorded last, once all of the job's outputs are in place; jobs already recorded
        # for the period were skipped above, so a record is never written twice.
        record = spark.createDataFrame([(job, p, rows, "done")], "job STRING, period DATE, rows BIGINT, status STRING")
        record.coalesce(1).write.mode("append").parquet(manifest)
        published += 1
    if not table_exists(spark, manifest):
        return spark.createDataFrame([], "job STRING, rows BIGINT, status STRING")
    return spark.read.parquet(manifest).filter(F.col("period") == F.lit(p)).select("job", "rows", "status")
