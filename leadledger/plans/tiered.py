"""Tiered-fee bank: a flat gross fee per loan by score band and amount, and per card.

Monthly job: unify the loan and card sheets, match each contract to the
latest eligible lead by phone and then by national id, audit the billed band
against the lead's score under the model version in force, recompute the fee
and classify the sale.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions import attributes as A
from ..functions.core import MONEY, blank_to_null, money, net_of_vat, utc_day
from ..functions.phones import normalise_phone
from ..operators.matching import rows_with_keys, two_way, waterfall
from ..operators.shaping import with_total
from ..sources.tables import Tables
from .leads import eligible_tier_leads, latest_send_day, latest_send_day_per_phone_df, prepare_leads
from .periods import resolve


def unified_product_statement_df(product_statement: DataFrame) -> DataFrame:
    """Loans and cards in one schema: signed amount (cards carry minus their limit),
    gross fee (cards at the flat card fee) and net fee."""
    gross = F.when(F.col("product_type") == "CC", F.lit(rules.CARD_GROSS_FEE).cast(MONEY)).otherwise(
        money("introducer_fee")
    )
    amount = F.when(F.col("product_type") == "UPL", money("loan_amount")).when(
        F.col("product_type") == "CC", (-money("card_limit")).cast(MONEY)
    )
    return product_statement.select(
        "contract_no", "product_type", "product_detail",
        F.trim("phone_number").alias("phone_number"), F.trim("customer_name").alias("customer_name"),
        blank_to_null("national_id").alias("national_id"), "score_band", "disbursed_date",
        amount.alias("amount"), gross.alias("gross_fee"), net_of_vat(gross).alias("net_fee"), "statement_month",
    )


def unified_product_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tiered bank's loan and card rows in one statement schema."""
    return unified_product_statement_df(Tables(spark, data_dir).product_statement)


def _gross_fee() -> F.Column:
    return A.tiered_gross_fee(F.col("product_type"), F.col("score_band"), money("loan_amount"))


def tiered_fee_df(product_statement: DataFrame) -> DataFrame:
    d = product_statement.distinct().withColumn("gross_fee", _gross_fee())
    return d.select(
        "contract_no", "product_type", "score_band", "gross_fee", net_of_vat(F.col("gross_fee")).alias("net_fee"),
        (F.col("gross_fee") == money("introducer_fee")).alias("fee_matches"),
    )


def tiered_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tiered bank's gross and net fee recomputed for every statement row."""
    return tiered_fee_df(Tables(spark, data_dir).product_statement)


def statement_keys(product_statement: DataFrame, period: _dt.date | None) -> DataFrame:
    df = product_statement
    if period is not None:
        df = df.filter(F.col("statement_month") == F.lit(period))
    return df.distinct().select(
        "*", F.trim("phone_number").alias("_phone"), blank_to_null("national_id").alias("_nid")
    )


def tier_leads(leads: DataFrame) -> DataFrame:
    return prepare_leads(
        leads.filter(F.col("bank_code").isin(*rules.TIER_BANKS) & F.col("sent_at").isNotNull()), ["nid"]
    )


def match_by_phone_then_nid_df(leads: DataFrame, product_statement: DataFrame,
                               period: _dt.date | None = None) -> DataFrame:
    """Waterfall match of distinct contracts: every lead on the same phone, else every
    lead with the same national id, else one residue row."""
    s = statement_keys(product_statement, period)
    l = tier_leads(leads).select(
        F.col("lead_id"), F.col("phone_number").alias("_l_phone"), F.col("nid").alias("_l_nid"),
        F.col("sent_at").alias("lead_sent_at"),
    )
    tiers = [("phone", "_phone", "_l_phone"), ("nid", "_nid", "_l_nid")]
    return waterfall(s, l, tiers, "contract_no", ["lead_id", "lead_sent_at"])


def match_by_phone_then_nid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts of every month matched to tiered-bank leads by phone, then national id."""
    t = Tables(spark, data_dir)
    return match_by_phone_then_nid_df(t.leads, t.product_statement).select(
        "contract_no", "match_tier", "lead_id", "lead_sent_at"
    )


def recon_tiered_products_df(leads: DataFrame, product_statement: DataFrame, period: _dt.date) -> DataFrame:
    """The month's ledger: one row per contract with its lead (largest id among the
    candidates of the first tier that matches), recomputed fee, variance and sale type."""
    s = statement_keys(product_statement, period)
    # Only phones the month's contracts can reach matter: their own phones, and the
    # phones of eligible leads carrying one of their national ids.  The lead log is cut
    # to those phones (statement-sized key sets) before the per-phone latest day.
    eligible = eligible_tier_leads(leads)
    nid_phones = eligible.join(
        s.select(F.col("_nid").alias("nid")).filter(F.col("nid").isNotNull()).distinct(), "nid", "left_semi"
    ).select("phone_number")
    phones = s.select(F.col("_phone").alias("phone_number")).filter(F.col("phone_number").isNotNull()).unionByName(
        nid_phones
    ).distinct()
    latest = latest_send_day(rows_with_keys(eligible, phones, "phone_number", "lead_id"))
    l = latest.select(
        "lead_id", F.col("phone_number").alias("_l_phone"), F.col("nid").alias("_l_nid"),
        "bound_code", "score", "bank_code", "created_at",
    )
    tiers = [("phone", "_phone", "_l_phone"), ("nid", "_nid", "_l_nid")]
    j = waterfall(s, l, tiers, "contract_no", ["lead_id", "bound_code", "score", "bank_code", "created_at"],
                  best_by="lead_id").drop("_phone", "_nid").withColumn("gross_fee", _gross_fee())
    j = j.select("*", F.struct("lead_id", "bound_code", "score", "bank_code", "created_at").alias("_lead")).drop(
        "lead_id", "bound_code", "score", "bank_code", "created_at"
    )
    lead_product = A.offer_product_type(F.col("_lead.bound_code"))
    sale = (
        F.when(F.col("_lead.lead_id").isNull(), F.lit("lead_not_found"))
        .when(lead_product == F.col("product_type"), F.lit("direct_sale"))
        .otherwise(F.lit("cross_sale"))
    )
    billed = money("introducer_fee")
    return j.select(
        "contract_no", "product_type", F.col("_lead.lead_id").alias("lead_id"), "match_tier", "score_band",
        "gross_fee", net_of_vat(F.col("gross_fee")).alias("net_fee"), billed.alias("introducer_fee"),
        (F.col("gross_fee") - billed).cast(MONEY).alias("variance"), sale.alias("sale_type"),
        F.col("_lead.score").alias("lead_score"), F.col("_lead.bound_code").alias("bound_code"),
        F.col("_lead.bank_code").alias("bank_code"), utc_day(F.col("_lead.created_at")).alias("lead_created_day"),
        money("loan_amount").alias("loan_amount"), "phone_number", "national_id", "disbursed_date",
        "statement_month",
    )


LEDGER_COLUMNS = ["contract_no", "product_type", "lead_id", "match_tier", "score_band", "gross_fee", "net_fee",
                  "introducer_fee", "variance", "sale_type"]


def recon_tiered_products(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Monthly ledger of the tiered-fee bank (default: the close month)."""
    t = Tables(spark, data_dir)
    return recon_tiered_products_df(t.leads, t.product_statement, resolve(t, period)).select(*LEDGER_COLUMNS)


def band_violations_df(ledger: DataFrame) -> DataFrame:
    """Matched contracts whose lead score is missing or outside the billed band's valid
    range under the lead's model version."""
    m = ledger.filter(F.col("lead_id").isNotNull()).withColumns(
        {
            "version": A.model_version(F.col("lead_created_day")),
            "band": F.when(F.col("product_type") == "CC", F.lit("CC")).otherwise(F.col("score_band")),
            "score": F.col("lead_score"),
        }
    )
    bad = A.score_outside_band(F.col("version"), F.col("band"), F.col("score")) | F.col("band").isNull()
    return m.filter(bad).select("contract_no", "lead_id", "version", "band", "score")


def band_violations(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Score-band violations among the month's matched tiered-bank contracts."""
    return band_violations_df(_ledger(spark, data_dir, period))


def _ledger(spark, data_dir, period):
    t = Tables(spark, data_dir)
    return recon_tiered_products_df(t.leads, t.product_statement, resolve(t, period))


def nid_band_mismatch_df(leads: DataFrame, product_statement: DataFrame) -> DataFrame:
    m = match_by_phone_then_nid_df(leads, product_statement).filter(F.col("lead_id").isNotNull())
    l = tier_leads(leads).select(F.col("lead_id").alias("_lid"), F.col("nid").alias("our_nid"), "bound_code")
    j = m.join(l, m["lead_id"] == l["_lid"])
    first = F.split_part(F.col("bound_code"), F.lit(" "), F.lit(1))
    our_band = F.when(first == "CC", F.lit("CC")).otherwise(F.element_at(F.split(F.col("bound_code"), " "), -1))
    their_band = F.when(F.col("product_type") == "CC", F.lit("CC")).otherwise(F.col("score_band"))
    j = j.select(
        "contract_no", "lead_id", "our_nid", F.col("_nid").alias("their_nid"),
        our_band.alias("our_band"), their_band.alias("their_band"),
    ).withColumns(
        {
            "nid_differs": ~F.col("our_nid").eqNullSafe(F.col("their_nid")),
            "band_differs": ~F.col("our_band").eqNullSafe(F.col("their_band")),
        }
    )
    return j.filter(F.col("nid_differs") | F.col("band_differs"))


def nid_band_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched contracts where our side and the bank's side disagree on national id or band."""
    t = Tables(spark, data_dir)
    return nid_band_mismatch_df(t.leads, t.product_statement)


def unmatched_rate_check_df(leads: DataFrame, product_statement: DataFrame) -> DataFrame:
    m = match_by_phone_then_nid_df(leads, product_statement)
    per = m.groupBy("statement_month", "contract_no").agg(F.max(F.col("match_tier") == "none").alias("_none"))
    g = per.groupBy("statement_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_none")).alias("unmatched")
    )
    rate = F.bround(F.col("unmatched").cast("decimal(20,0)") / F.col("rows"), 6).cast("decimal(9,6)")
    return g.select("statement_month", "rows", "unmatched", rate.alias("rate"),
                    (rate < F.lit(rules.UNMATCHED_RATE_LIMIT)).alias("passed"))


def unmatched_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of the tiered bank's contracts that find no lead, against the 5% limit."""
    t = Tables(spark, data_dir)
    return unmatched_rate_check_df(t.leads, t.product_statement)


def average_fee_by_product_df(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.bround(F.avg("introducer_fee"), 2).cast(MONEY).alias("avg_billed"),
        F.bround(F.avg("gross_fee"), 2).cast(MONEY).alias("avg_recomputed"),
    )


def average_fee_by_product(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Count and mean billed and recomputed fee per product for the month."""
    return average_fee_by_product_df(_ledger(spark, data_dir, period))


def tiered_fee_summary_df(ledger: DataFrame) -> DataFrame:
    """Fee per (receiver, product type) plus one grand total; VAT removed once, from the sums."""
    receiver = F.when(F.col("lead_id").isNull(), F.lit("TP")).otherwise(
        A.offer_receiver(F.col("bank_code"), F.col("bound_code"))
    )
    d = ledger.withColumn("receiver", receiver)
    g = with_total(d, ["receiver", "product_type"], [F.count(F.lit(1)).alias("contracts"),
                                                     F.sum("gross_fee").alias("gross_fee")])
    return g.select("receiver", "product_type", "contracts", F.col("gross_fee").cast(MONEY).alias("gross_fee"),
                    net_of_vat(F.col("gross_fee")).alias("net_fee"))


def tiered_fee_summary(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """The tiered bank's fee summary by receiver and product type with one grand total."""
    return tiered_fee_summary_df(_ledger(spark, data_dir, period))


def cross_sell_rate_df(product_statement: DataFrame) -> DataFrame:
    d = product_statement.distinct().select(
        "statement_month", blank_to_null("phone_number").alias("p"), blank_to_null("national_id").alias("n")
    )
    person = d.filter(F.col("p").isNotNull() | F.col("n").isNotNull())
    groups = person.groupBy("statement_month", "p", "n").agg(F.count(F.lit(1)).alias("size"))
    repeat = groups.groupBy("statement_month").agg(
        F.coalesce(F.sum(F.when(F.col("size") > 1, F.col("size"))), F.lit(0)).alias("repeat_rows")
    )
    allr = d.groupBy("statement_month").agg(F.count(F.lit(1)).alias("all_rows"))
    j = allr.join(repeat, "statement_month", "left").fillna(0, ["repeat_rows"])
    rate = F.bround(F.col("repeat_rows").cast("decimal(20,0)") / F.lit(2) / F.col("all_rows") * F.lit(100), 4)
    return j.select("statement_month", "all_rows", F.col("repeat_rows").cast("bigint").alias("repeat_rows"),
                    F.when(F.col("all_rows") > 0, rate).cast("decimal(12,4)").alias("rate"))


def cross_sell_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's statement rows that belong to people with more than one contract."""
    return cross_sell_rate_df(Tables(spark, data_dir).product_statement)


def forwarded_vs_billed_df(leads: DataFrame, product_statement: DataFrame, period: _dt.date) -> DataFrame:
    end = F.last_day(F.lit(period))
    ours = latest_send_day_per_phone_df(leads).filter(
        (F.col("sent_day") >= F.date_sub(end, 89)) & (F.col("sent_day") <= end)
    ).select(blank_to_null("phone_number").alias("phone_number"))
    theirs = product_statement.filter(F.col("statement_month") == F.lit(period)).select(
        blank_to_null("phone_number").alias("phone_number")
    )
    return two_way(ours, theirs, "phone_number")


def forwarded_vs_billed(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Phones forwarded to the tiered bank in the 90 days to month end against phones on its statement."""
    t = Tables(spark, data_dir)
    return forwarded_vs_billed_df(t.leads, t.product_statement, resolve(t, period))


def normalise_phone_numbers_df(leads: DataFrame, product_statement: DataFrame,
                               prefix_map: dict[str, str] | None = None) -> DataFrame:
    raw = leads.select(F.lit("leads").alias("source"), F.col("phone_number").alias("raw_phone")).unionByName(
        product_statement.select(F.lit("product_statement").alias("source"), F.col("phone_number").alias("raw_phone"))
    ).distinct()
    return raw.select("source", "raw_phone", normalise_phone(F.col("raw_phone"), prefix_map).alias("phone"))


def normalise_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old 11-digit mobile numbers rewritten to their current form, for both sides of a phone join."""
    t = Tables(spark, data_dir)
    return normalise_phone_numbers_df(t.leads, t.product_statement)
