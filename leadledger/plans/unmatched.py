"""Why a partner bills contracts that find no lead, so that they can be settled with the partner.

The leads that an unmatched row could mean are those with its id, phone or national id.
They are reduced to the strongest evidence per key before any join, so a phone carried
by a large share of all leads costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions.core import blank_to_null
from ..sources.tables import Tables
from . import percentage, tiered
from .leads import prepare_leads

#: What related leads prove, from weak to strong; the strongest is the reason.
TIER_REASONS = ("unknown", "other_partner", "not_sent", "not_eligible", "superseded")
LOAN_REASONS = ("unknown", "other_partner", "not_sent", "other_send_day")


def _reason(strength: Column, reasons: tuple) -> Column:
    return F.element_at(F.array(*[F.lit(r) for r in reasons]), F.coalesce(strength, F.lit(0)) + 1)


def evidence(leads: DataFrame, banks: tuple, key: str, eligible: Column | None = None) -> DataFrame:
    """(key, strength): per non-empty value of `key`, the strongest that any lead with it proves for the lender `banks`."""
    own = F.col("bank_code").isin(*banks)
    strength = F.when(~own, 1).when(F.col("sent_at").isNull(), 2).otherwise(3)
    if eligible is not None:
        strength = F.when(own & eligible, 4).otherwise(strength)
    return leads.filter(F.col(key) != "").groupBy(F.col(key).cast("string").alias("key")).agg(F.max(strength).alias("strength"))


def unmatched_loans(t: Tables) -> DataFrame:
    rows = percentage.match_statement_exact_df(t.leads, t.loan_disbursals).filter(~F.col("matched"))
    known = evidence(t.leads.withColumn("id", F.col("lead_id").cast("string")), (rules.PCT_LENDER,), "id")
    return rows.join(known, F.col("statement_lead_id").cast("string") == F.col("key"), "left").select(
        F.lit(rules.PCT_LENDER).alias("lender"), "statement_month", "contract_no", F.col("commission").alias("fee"),
        _reason(F.col("strength"), LOAN_REASONS).alias("reason"))


def unmatched_products(t: Tables) -> DataFrame:
    rows = tiered.recon_tiered_products_df(t.leads, t.product_statement, None).filter(F.col("sale_type") == "lead_not_found")
    leads = prepare_leads(t.leads, ["nid", "qualified"])
    eligible = F.col("was_sent") & F.col("send_info").isNotNull() & F.col("qualified")
    phones = evidence(leads, rules.TIER_BANKS, "phone_number", eligible).toDF("_phone", "by_phone")
    people = evidence(leads, rules.TIER_BANKS, "nid", eligible).toDF("_nid", "by_nid")
    return rows.join(phones, blank_to_null("phone_number") == F.col("_phone"), "left").join(
        people, blank_to_null("national_id") == F.col("_nid"), "left",
    ).select(
        F.lit(rules.TIER_BANK).alias("lender"), "statement_month", "contract_no", F.col("introducer_fee").alias("fee"),
        _reason(F.greatest("by_phone", "by_nid"), TIER_REASONS).alias("reason"))


def explain_unmatched_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement rows of the percentage lender and the tiered bank without a lead, each once, with the fee at stake and
    the first reason that holds."""
    t = Tables(spark, data_dir)
    return unmatched_loans(t).unionByName(unmatched_products(t))
