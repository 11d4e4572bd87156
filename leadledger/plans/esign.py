"""E-signature: two-way monthly comparison of our signing log with the vendor's lists.

Our log is reduced to one signing per (phone, token) with a map-side
aggregate of the winning row, then compared with the vendor's list by phone.
One-sided phones get a reason from the other months of both sides.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions.core import in_month, parse_utc_timestamp, utc_month
from ..operators.matching import two_way
from ..sources.tables import Tables
from .periods import resolve

STATE_SCHEMA = "struct<state_track: array<struct<state: string, at: string>>>"


def signing_rows(esignatures: DataFrame) -> DataFrame:
    """Signed or expired signing events."""
    return esignatures.filter(F.col("status").isin("signed", "expired"))


def keep_one_signature(rows: DataFrame) -> DataFrame:
    """One row per (phone, token), null phone its own group: the latest signing, then the
    greater application id, then 'signed' before 'expired'."""
    ranked = F.struct(
        F.col("signed_at"), F.col("application_id"), (F.col("status") == "signed").alias("_signed"),
        F.col("status"), F.col("state_info"), F.col("lead_client_code"),
    )
    best = rows.groupBy("lead_phone_number", "lead_unique_token").agg(F.max(ranked).alias("_b"))
    onboard = F.get(F.from_json(F.col("_b.state_info"), STATE_SCHEMA)["state_track"], 0)["at"]
    return best.select(
        "lead_phone_number", "lead_unique_token",
        F.col("_b.application_id").alias("application_id"), F.col("_b.status").alias("status"),
        F.col("_b.signed_at").alias("signed_at"), parse_utc_timestamp(onboard).alias("onboarded_at"),
        F.col("_b.lead_client_code").alias("lead_client_code"),
    )


def one_signature_per_phone_token_df(esignatures: DataFrame) -> DataFrame:
    return keep_one_signature(signing_rows(esignatures)).drop("lead_client_code")


def one_signature_per_phone_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole signing row per (phone, token) from our e-signature log."""
    return one_signature_per_phone_token_df(Tables(spark, data_dir).esignatures)


def our_month_rows(esignatures: DataFrame, period: _dt.date) -> DataFrame:
    """Our card-partner signings of the month, before keeping one per (phone, token)."""
    return signing_rows(esignatures).filter(
        (F.col("lead_client_code") == rules.CARD_BANK) & in_month("signed_at", period)
    )


def recon_esign_df(esignatures: DataFrame, vendor_signatures: DataFrame, period: _dt.date) -> DataFrame:
    ours = keep_one_signature(our_month_rows(esignatures, period)).filter(F.col("lead_phone_number").isNotNull())
    theirs = vendor_signatures.filter(F.col("month") == F.lit(period)).distinct().filter(
        F.col("phone_number").isNotNull()
    )
    o = ours.groupBy(F.col("lead_phone_number").alias("phone_number")).agg(
        F.count(F.lit(1)).alias("our_count"), F.max(F.col("status") == "expired").alias("_expired")
    )
    t = theirs.groupBy("phone_number").agg(F.count(F.lit(1)).alias("their_count"))
    sides = two_way(o, t, "phone_number")
    other_vendor = vendor_signatures.filter(
        (F.col("month") != F.lit(period)) & F.col("phone_number").isNotNull()
    ).select(F.col("phone_number").alias("_vp")).distinct().withColumn("_in_other_list", F.lit(True))
    other_ours = signing_rows(esignatures).filter(
        (F.col("lead_client_code") == rules.CARD_BANK) & ~in_month("signed_at", period)
        & F.col("lead_phone_number").isNotNull()
    ).select(F.col("lead_phone_number").alias("_op")).distinct().withColumn("_signed_other", F.lit(True))
    j = (
        sides.join(o, "phone_number", "left").join(t, "phone_number", "left")
        .join(other_vendor, F.col("phone_number") == F.col("_vp"), "left")
        .join(other_ours, F.col("phone_number") == F.col("_op"), "left")
    )
    reason = (
        F.when((F.col("side") == "ours_only") & F.coalesce("_in_other_list", F.lit(False)), F.lit("other_month"))
        .when((F.col("side") == "ours_only") & F.coalesce("_expired", F.lit(False)), F.lit("expired"))
        .when((F.col("side") == "theirs_only") & F.coalesce("_signed_other", F.lit(False)), F.lit("other_month"))
    )
    return j.select(
        "phone_number", "side", F.coalesce("our_count", F.lit(0)).alias("our_count"),
        F.coalesce("their_count", F.lit(0)).alias("their_count"), reason.alias("reason"),
    )


def recon_esign(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Our signed contracts against the vendor's list for one month, by phone."""
    t = Tables(spark, data_dir)
    return recon_esign_df(t.esignatures, t.vendor_signatures, resolve(t, period))


def explain_unmatched_signatures_df(esignatures: DataFrame, vendor_signatures: DataFrame, applications: DataFrame,
                                    period: _dt.date) -> DataFrame:
    r = recon_esign_df(esignatures, vendor_signatures, period).filter(F.col("side") != "both")
    v = vendor_signatures.filter(F.col("phone_number").isNotNull()).groupBy(F.col("phone_number").alias("_vp")).agg(
        F.max(F.col("month") < F.lit(period)).alias("_earlier"), F.max(F.col("month") > F.lit(period)).alias("_later")
    )
    exp = keep_one_signature(our_month_rows(esignatures, period)).filter(F.col("status") == "expired").select(
        F.col("lead_phone_number").alias("_ep")
    ).distinct().withColumn("_expired", F.lit(True))
    apps = applications.filter(F.col("lead_phone_number").isNotNull()).select(
        F.col("lead_phone_number").alias("_ap")
    ).distinct().withColumn("_has_app", F.lit(True))
    j = (
        r.join(v, F.col("phone_number") == F.col("_vp"), "left")
        .join(exp, F.col("phone_number") == F.col("_ep"), "left")
        .join(apps, F.col("phone_number") == F.col("_ap"), "left")
    )
    evidence = (
        F.when(F.coalesce("_earlier", F.lit(False)), F.lit("listed_earlier"))
        .when(F.coalesce("_later", F.lit(False)), F.lit("listed_later"))
        .when(F.coalesce("_expired", F.lit(False)), F.lit("expired"))
        .when((F.col("side") == "theirs_only") & F.col("_has_app").isNull(), F.lit("no_application"))
        .otherwise(F.lit("unexplained"))
    )
    return j.select("phone_number", "side", evidence.alias("evidence"))


def explain_unmatched_signatures(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Evidence for phones found on only one side of the month's signature comparison."""
    t = Tables(spark, data_dir)
    return explain_unmatched_signatures_df(t.esignatures, t.vendor_signatures, t.applications, resolve(t, period))


def one_sided_duplicates_df(esignatures: DataFrame, vendor_signatures: DataFrame, period: _dt.date) -> DataFrame:
    o = our_month_rows(esignatures, period).filter(F.col("lead_phone_number").isNotNull()).groupBy(
        F.col("lead_phone_number").alias("phone_number")
    ).agg(F.count(F.lit(1)).alias("our_count"))
    t = vendor_signatures.filter((F.col("month") == F.lit(period)) & F.col("phone_number").isNotNull()).groupBy(
        "phone_number"
    ).agg(F.count(F.lit(1)).alias("their_count"))
    j = o.join(t, "phone_number", "full_outer").select(
        "phone_number", F.coalesce("our_count", F.lit(0)).alias("our_count"),
        F.coalesce("their_count", F.lit(0)).alias("their_count"),
    )
    return j.filter((F.col("our_count") > 1) != (F.col("their_count") > 1))


def one_sided_duplicates(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Phones repeated on only one side of the month's signature comparison."""
    t = Tables(spark, data_dir)
    return one_sided_duplicates_df(t.esignatures, t.vendor_signatures, resolve(t, period))


def esign_monthly_counts_df(esignatures: DataFrame, vendor_signatures: DataFrame) -> DataFrame:
    ours = keep_one_signature(signing_rows(esignatures)).filter(F.col("lead_client_code") == rules.CARD_BANK).select(
        F.lit("ours").alias("side"), utc_month("signed_at").alias("month"), "status",
        F.col("lead_phone_number").alias("phone"),
    )
    theirs = vendor_signatures.distinct().select(
        F.lit("theirs").alias("side"), "month", F.lit("listed").alias("status"), F.col("phone_number").alias("phone")
    )
    return ours.unionByName(theirs).groupBy("side", "month", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("phone").alias("phones")
    )


def esign_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signatures per month and status on our side, and listed signatures on the vendor's."""
    t = Tables(spark, data_dir)
    return esign_monthly_counts_df(t.esignatures, t.vendor_signatures)
