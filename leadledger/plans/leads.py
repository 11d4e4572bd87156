"""The lead log: parsed attributes, channels, bands and per-phone views.

`prepare_leads` parses the JSON attributes once; every reconciliation starts
from it.  Per-phone windows never see null phones, and the over-used
placeholder phones can be excluded, so no window partition grows with the
test and masked sends.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import rules
from ..functions import attributes as A
from ..functions.core import utc_day
from ..sources.tables import Tables


DERIVED = ("sender", "channel", "province", "nid", "recycled", "qualified", "forwarded", "score_used", "sent_day",
           "batch_month", "channel_v1", "channel_v2")
_NEEDS = {"channel_v1": ("sender", "channel"), "channel_v2": ("sender", "channel"), "batch_month": ("sent_day",)}
_FROM_OTHER = {"sender": "sender", "channel": "channel", "province": "province", "nid": "id_card_number"}


def prepare_leads(leads: DataFrame, columns=None) -> DataFrame:
    """Leads with the derived fields every job uses (all of `DERIVED`, or only `columns`).

    Expressions are built only for the fields asked for: each one is a tree of column
    objects assembled through the JVM gateway, and unused ones would cost plan-building
    time even though Catalyst drops them before execution."""
    want = set(DERIVED if columns is None else columns)
    for c in list(want):
        want |= set(_NEEDS.get(c, ()))
    df = leads
    parsed = want & (set(_FROM_OTHER) | {"recycled"})
    if parsed:
        df = df.withColumn("_o", A.lead_other("other"))
    first = {c: F.col("_o")[_FROM_OTHER[c]] for c in _FROM_OTHER if c in want}
    if "recycled" in want:
        first["recycled"] = F.coalesce(F.col("_o.recycled") == "true", F.lit(False))
    if "qualified" in want:
        first["qualified"] = A.is_qualified("pre_scoring_data")
    if "forwarded" in want:
        first["forwarded"] = F.coalesce(F.col("was_sent") & F.col("send_info").isNotNull(), F.lit(False))
    if "score_used" in want:
        first["score_used"] = A.score_used("score", "score_range")
    if "sent_day" in want:
        first["sent_day"] = utc_day("sent_at")
    if first:
        df = df.withColumns(first)
    second = {}
    if "batch_month" in want:
        second["batch_month"] = F.trunc("sent_day", "month")
    if "channel_v1" in want:
        second["channel_v1"] = A.channel_v1(F.col("sender"), F.col("channel"))
    if "channel_v2" in want:
        second["channel_v2"] = A.channel_v2(F.col("sender"), F.col("channel"))
    if second:
        df = df.withColumns(second)
    return df.drop("_o") if parsed else df


def partner_leads(leads: DataFrame, bank_codes, columns=None) -> DataFrame:
    codes = [bank_codes] if isinstance(bank_codes, str) else list(bank_codes)
    return prepare_leads(leads.filter(F.col("bank_code").isin(*codes)), columns)


def extract_partner_leads_df(leads: DataFrame, bank_code: str, end_day: _dt.date | None = None) -> DataFrame:
    """One partner's sent leads up to an end day, attributes parsed: the shared input of its reconciliation."""
    df = leads.filter((F.col("bank_code") == bank_code) & F.col("was_sent") & F.col("sent_at").isNotNull())
    df = prepare_leads(df, ["sender", "channel", "province", "nid", "recycled", "qualified", "forwarded",
                            "score_used", "batch_month"])
    if end_day is not None:
        df = df.filter(F.col("sent_day") <= F.lit(end_day))
    return df.select(
        "lead_id", "phone_number", "bound_code", F.col("score_used").alias("score"), "telco_code", "sent_day",
        "batch_month", "sender", "channel", "province", "nid", "recycled", "qualified", "forwarded",
    )


def extract_partner_leads(spark: SparkSession, data_dir: str, bank_code: str = rules.PCT_LENDER,
                          end_day: _dt.date | None = None) -> DataFrame:
    """Sent leads of one partner (default the percentage lender), up to an optional end day."""
    return extract_partner_leads_df(Tables(spark, data_dir).leads, bank_code, end_day)


def lead_channel_df(leads: DataFrame) -> DataFrame:
    p = prepare_leads(leads, ["channel_v1", "channel_v2"])
    return p.select("lead_id", "channel_v1", "channel_v2")


def lead_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel label of every lead under both channel rule sets."""
    return lead_channel_df(Tables(spark, data_dir).leads)


def percentage_score_band_df(leads: DataFrame) -> DataFrame:
    p = partner_leads(leads, rules.PCT_LENDER, ["score_used"])
    band = A.percentage_band(F.col("score_used"))
    return p.select(
        "lead_id",
        F.col("score_used").cast("int").alias("score_used"),
        band.alias("band"),
        F.when(band.isNotNull() & F.col("bound_code").isNotNull(), band == F.col("bound_code")).alias("band_agrees"),
    )


def percentage_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of every percentage-lender lead from its score or score range, and whether it agrees with the offer band."""
    return percentage_score_band_df(Tables(spark, data_dir).leads)


def sender_score_range_df(leads: DataFrame) -> DataFrame:
    p = partner_leads(leads, rules.MULTI_LENDER, ["sender", "channel_v2"])
    bound = F.when(
        (F.col("score") == 650) & (F.col("telco_code") == rules.TELCO_A), F.lit("MULTI02")
    ).otherwise(F.col("bound_code"))
    p = p.withColumn("bound_code", bound)
    group = (
        F.when(F.col("sender").isin(*rules.WEB_SENDERS), F.lit("WEB"))
        .when((F.col("channel_v2") == "SMS") & (F.col("telco_code") == rules.TELCO_B), F.lit("CARRIER_B"))
        .when((F.col("channel_v2") == "SMS") & (F.col("telco_code") == rules.TELCO_A), F.lit("CARRIER_A"))
        .otherwise(F.lit("other"))
    )
    p = p.withColumn("sender_group", group)
    s = F.col("score")
    score_range = (
        F.when(F.col("sender_group") == "CARRIER_A",
               F.when((s >= 601) & (s <= 630), F.lit("[601-630]"))
               .when((s >= 631) & (s <= 649), F.lit("[631-649]"))
               .when(s >= 650, F.lit("[650+]")))
        .when(F.col("sender_group") == "WEB",
              F.when((s >= 581) & (s <= 599), F.lit("[581-600]"))
              .when((s >= 600) & (s <= 629), F.lit("[600-629]"))
              .when(s >= 630, F.lit("[630+]"))
              .when(F.col("bound_code") == "MULTI00", F.lit("no_score")))
        .when(F.col("sender_group") == "CARRIER_B",
              F.when(F.col("bound_code") == "MULTI01", F.lit("[600-629]"))
              .when(F.col("bound_code") == "MULTI02", F.lit("[630+]")))
    )
    return p.select(
        "lead_id", "bound_code", "sender_group",
        F.coalesce(score_range, F.lit("other")).alias("score_range"),
        A.risk_group(F.col("bound_code")).alias("risk_group"),
    )


def sender_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score range and risk group of multi-channel leads by sender group, carrier and bound code."""
    return sender_score_range_df(Tables(spark, data_dir).leads)


def score_model_version_df(leads: DataFrame) -> DataFrame:
    df = leads.filter(F.col("bank_code").isin(*rules.TIER_BANKS)).withColumn("created_day", utc_day("created_at"))
    return df.select("lead_id", "created_day", A.model_version(F.col("created_day")).alias("version"))


def score_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring model version in force on each tiered-bank lead's creation day."""
    return score_model_version_df(Tables(spark, data_dir).leads)


def classify_offer_receiver_df(leads: DataFrame) -> DataFrame:
    df = leads.filter(F.col("bank_code").isin(*rules.TIER_BANKS))
    return df.select(
        "lead_id",
        A.offer_receiver(F.col("bank_code"), F.col("bound_code")).alias("receiver"),
        A.offer_product_type(F.col("bound_code")).alias("product_type"),
    )


def classify_offer_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver (head office or trade partner) and product type of every tiered-bank lead."""
    return classify_offer_receiver_df(Tables(spark, data_dir).leads)


def eligible_tier_leads(leads: DataFrame, bank_codes=rules.TIER_BANKS) -> DataFrame:
    """Forwarded, pre-qualified leads with a phone and a send time."""
    df = leads.filter(
        F.col("bank_code").isin(*bank_codes) & F.col("was_sent") & F.col("send_info").isNotNull()
        & F.col("phone_number").isNotNull() & F.col("sent_at").isNotNull()
    )
    return prepare_leads(df, ["qualified", "nid", "sent_day"]).filter(F.col("qualified"))


def latest_send_day_per_phone_df(leads: DataFrame, bank_codes=rules.TIER_BANKS) -> DataFrame:
    """Per phone, every eligible lead on the phone's latest send day (ties kept).

    Written as an aggregate joined back on (phone, day) rather than a window
    over the phone: the aggregate combines map-side, and the join key includes
    the day, so a phone carried by a large share of all leads is still spread
    over many tasks."""
    return latest_send_day(eligible_tier_leads(leads, bank_codes))


def latest_send_day(eligible: DataFrame) -> DataFrame:
    """Rows of `eligible` (prepared leads) on their phone's latest send day."""
    last = eligible.groupBy("phone_number").agg(F.max("sent_day").alias("sent_day"))
    df = eligible.join(last, ["phone_number", "sent_day"], "left_semi")
    return df.select("phone_number", "lead_id", "sent_day", "bound_code", "score", "nid", "sent_at", "bank_code",
                     "created_at")


def latest_send_day_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible tiered-bank leads on each phone's latest send day, ties kept."""
    return latest_send_day_per_phone_df(Tables(spark, data_dir).leads).select(
        "phone_number", "lead_id", "sent_day", "bound_code", "score"
    )


def send_sequence_per_phone_df(leads: DataFrame) -> DataFrame:
    """Running send number per phone, ordered by (UTC send day, lead_id).

    Two levels keep a hot phone from landing in one task: per-(phone, day)
    counts are aggregated map-side and turned into day offsets by a window over
    that small table; the row number is then taken within (phone, day) only."""
    df = leads.filter(
        (F.col("bank_code") == rules.PCT_LENDER) & F.col("sent_at").isNotNull() & F.col("phone_number").isNotNull()
    ).select("lead_id", "phone_number", utc_day("sent_at").alias("sent_day"))
    per_day = df.groupBy("phone_number", "sent_day").agg(F.count(F.lit(1)).alias("_day_n"))
    w_days = Window.partitionBy("phone_number").orderBy("sent_day")
    offsets = per_day.select(
        "phone_number", "sent_day",
        (F.sum("_day_n").over(w_days) - F.col("_day_n")).alias("_offset"),
        F.sum("_day_n").over(Window.partitionBy("phone_number")).alias("_total"),
    )
    w = Window.partitionBy("phone_number", "sent_day").orderBy("lead_id")
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .join(offsets, ["phone_number", "sent_day"])
        .select(
            "lead_id", "phone_number",
            (F.col("_offset") + F.col("_rn")).cast("int").alias("seq"),
            ((F.col("_offset") + F.col("_rn")) == F.col("_total")).alias("is_last"),
        )
    )


def send_sequence_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running send number of each percentage-lender lead on its phone, and whether it is the phone's last."""
    return send_sequence_per_phone_df(Tables(spark, data_dir).leads)


def sent_leads_by_band_df(leads: DataFrame, bank_code: str) -> DataFrame:
    df = leads.filter((F.col("bank_code") == bank_code) & F.col("was_sent") & F.col("sent_at").isNotNull())
    df = prepare_leads(df, ["batch_month", "sender", "qualified"])
    return df.groupBy("batch_month", "sender", "telco_code", "bound_code").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("qualified")).alias("qualified"),
        F.count_distinct("phone_number").alias("phones"),
    )


def sent_leads_by_band(spark: SparkSession, data_dir: str, bank_code: str = rules.PCT_LENDER) -> DataFrame:
    """Volume check before billing: sent leads per batch month, sender, carrier and bound code."""
    return sent_leads_by_band_df(Tables(spark, data_dir).leads, bank_code)


def placeholder_phones(leads: DataFrame, threshold: int = rules.PLACEHOLDER_PHONE_LEADS) -> DataFrame:
    """Phones carried by more than `threshold` sent leads over the whole log (at most
    rows/threshold of them; AQE broadcasts the list when its measured size allows)."""
    return (
        leads.filter(F.col("phone_number").isNotNull() & F.col("sent_at").isNotNull())
        .groupBy("phone_number").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > threshold)
        .select("phone_number")
    )


def placeholder_phone_audit_df(leads: DataFrame, threshold: int = rules.PLACEHOLDER_PHONE_LEADS) -> DataFrame:
    sent = leads.filter(F.col("sent_at").isNotNull() & F.col("phone_number").isNotNull())
    flagged = placeholder_phones(sent, threshold)
    return (
        sent.join(flagged, "phone_number", "left_semi")
        .withColumn("month", F.trunc(utc_day("sent_at"), "month"))
        .groupBy("phone_number", "bank_code", "month")
        .agg(F.count(F.lit(1)).alias("leads"))
    )


def placeholder_phone_audit(spark: SparkSession, data_dir: str,
                            threshold: int = rules.PLACEHOLDER_PHONE_LEADS) -> DataFrame:
    """Sent leads per partner and month on phones shared by implausibly many leads."""
    return placeholder_phone_audit_df(Tables(spark, data_dir).leads, threshold)


def resend_profile_df(leads: DataFrame) -> DataFrame:
    df = leads.filter(
        (F.col("bank_code") == rules.MULTI_LENDER) & F.col("was_sent") & F.col("sent_at").isNotNull()
    )
    df = prepare_leads(df, ["nid"]).filter(F.col("nid").isNotNull())
    g = df.groupBy("nid").agg(
        F.count(F.lit(1)).alias("num_sent"),
        F.min("sent_at").alias("earliest_sent"),
        F.max("sent_at").alias("recent_sent"),
    ).filter(F.col("num_sent") > 1)
    # Distinct send times are collected only for people sent more than once; a
    # group's list is bounded by its distinct timestamps, not by its rows.
    times = (
        df.join(g.select("nid"), "nid", "left_semi")
        .select("nid", "sent_at").distinct()
        .groupBy("nid").agg(F.sort_array(F.collect_list("sent_at")).alias("send_times"))
    )
    e, r = utc_day("earliest_sent"), utc_day("recent_sent")
    return g.join(times, "nid").select(
        "nid", "num_sent", "earliest_sent", "recent_sent", "send_times",
        ((F.year(r) - F.year(e)) * 12 + F.month(r) - F.month(e)).cast("int").alias("month_span"),
    )


def resend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """People the multi-channel lender received more than once, with their send history span."""
    return resend_profile_df(Tables(spark, data_dir).leads)


def approx_distinct_phones_df(leads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates per partner and send month.  rsd=0.01 keeps the error
    well inside 5% at three standard deviations."""
    df = prepare_leads(leads.filter(F.col("sent_at").isNotNull()), ["batch_month", "nid"])
    return df.groupBy("bank_code", F.col("batch_month").alias("month")).agg(
        F.approx_count_distinct("phone_number", rsd).cast("double").alias("phones"),
        F.approx_count_distinct("nid", rsd).cast("double").alias("nids"),
    )


def approx_distinct_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct people reached per partner and month, by phone and by national id."""
    return approx_distinct_phones_df(Tables(spark, data_dir).leads)
