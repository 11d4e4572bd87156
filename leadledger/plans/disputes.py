"""Leads that the multi-channel lender rejected as duplicates, and whether our own earlier sends bear it out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import rules
from ..functions import attributes as A
from ..functions.core import MONEY, upper_trim
from ..functions.phones import normalise_phone
from ..sources.tables import Tables
from .leads import placeholder_phones, prepare_leads
from .multichannel import feedback_rows


def rejected_duplicates(lead_feedback: DataFrame) -> DataFrame:
    """(lead_key, month, from_a): leads flagged as duplicates in a month and not qualified in it; from_a where carrier A flags them."""
    flagged = upper_trim("duplicate_data") == "Y"
    months = feedback_rows(lead_feedback).filter(F.col("lead_key").isNotNull()).groupBy("lead_key", "month").agg(
        F.max("verdict").alias("verdict"), F.max(flagged).alias("flagged"), F.max(flagged & (F.col("telco") == rules.TELCO_A)).alias("from_a"))
    return months.filter(F.col("flagged") & ~F.col("verdict").eqNullSafe("Y")).select("lead_key", "month", "from_a")


def earlier_sends(sent: DataFrame, key: str) -> DataFrame:
    """(key, sent_at, earlier): for each time at which a value of `key` was sent, its last send before that time.  The one
    before is the neighbour in the order of times, so sends are never paired."""
    times = sent.filter(F.col(key) != "").groupBy(key, "sent_at").agg(F.max("lead_id").alias("lead_id"))
    before = F.lag(F.struct("sent_at", "lead_id")).over(Window.partitionBy(key).orderBy("sent_at"))
    return times.select(key, "sent_at", before.alias(f"earlier_{key}"))


def duplicate_rejection_disputes_df(leads: DataFrame, lead_feedback: DataFrame) -> DataFrame:
    rejected = rejected_duplicates(lead_feedback)
    own = prepare_leads(leads.filter(F.col("bank_code") == rules.MULTI_LENDER), ["nid", "sender"]).withColumn("phone", normalise_phone(F.col("phone_number")))
    shared = placeholder_phones(leads).select(normalise_phone(F.col("phone_number")).alias("phone")).distinct()
    sent = own.filter(F.col("sent_at").isNotNull())
    by_nid, by_phone = earlier_sends(sent, "nid"), earlier_sends(sent.join(shared, "phone", "left_anti"), "phone")
    j = rejected.join(own, rejected["lead_key"] == own["lead_id"], "left").join(by_nid, ["nid", "sent_at"], "left").join(by_phone, ["phone", "sent_at"], "left")
    proof = (F.when(F.col("sent_at").isNull(), "no_lead").when(F.col("earlier_nid").isNotNull(), "nid")
             .when(F.col("earlier_phone").isNotNull(), "phone").otherwise("none"))
    earlier = F.coalesce("earlier_nid", "earlier_phone")
    fee = A.multichannel_lead_fee(F.col("sender"), A.multichannel_score_range(F.col("sender"), F.col("score"), F.col("bound_code")))
    return j.select(
        F.col("lead_key").alias("lead_id"), "month", proof.alias("proof"), earlier["lead_id"].alias("earlier_lead_id"),
        earlier["sent_at"].alias("earlier_sent_at"),
        F.when((proof == "none") & F.col("from_a"), fee).otherwise(0).cast(MONEY).alias("claim"))


def duplicate_rejection_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected duplicates with our earlier send of the same person that proves them, or the fee to claim if there is none."""
    t = Tables(spark, data_dir)
    return duplicate_rejection_disputes_df(t.leads, t.lead_feedback)
