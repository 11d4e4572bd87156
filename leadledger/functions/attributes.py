"""Lead attributes held as JSON text, and the labels derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import rules

# Keys of leads.other.  Every field is read as text: a JSON number or boolean
# comes back as its literal text, and a malformed object gives all nulls.
OTHER_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in ("sender", "channel", "province", "id_card_number", "recycled")]
)
PRE_SCORING_SCHEMA = T.StructType([T.StructField("is_qualified", T.StringType())])


def lead_other(c: Column | str = "other") -> Column:
    """leads.other parsed to a struct of strings (sender, channel, province, id_card_number, recycled)."""
    return F.from_json(F.col(c) if isinstance(c, str) else c, OTHER_SCHEMA)


def is_qualified(c: Column | str = "pre_scoring_data") -> Column:
    """True only when pre-scoring says is_qualified: true."""
    parsed = F.from_json(F.col(c) if isinstance(c, str) else c, PRE_SCORING_SCHEMA)
    return F.coalesce(parsed["is_qualified"] == "true", F.lit(False))


def score_used(score: Column | str = "score", score_range: Column | str = "score_range") -> Column:
    """The score, else the first three characters of the score range as an integer."""
    s = F.col(score) if isinstance(score, str) else score
    r = F.col(score_range) if isinstance(score_range, str) else score_range
    floor = F.substring(r, 1, 3)
    return F.coalesce(s, F.when(floor.rlike(r"^-?[0-9]+$"), floor.try_cast("int")))


def channel_v1(sender: Column, channel: Column) -> Column:
    """First channel rule set: both fields null -> 'sms'; a known sender -> itself; else null."""
    return (
        F.when(sender.isNull() & channel.isNull(), F.lit("sms"))
        .when(sender.isin("sms", *rules.WEB_SENDERS), sender)
    )


def channel_v2(sender: Column, channel: Column) -> Column:
    """Second channel rule set, first rule that holds wins."""
    return (
        F.when((sender == "sms") | (sender.isNull() & channel.isNull()), F.lit("SMS"))
        .when(sender == "cold_call", F.lit("ColdCall"))
        .when(channel == "sms", F.lit("SMS"))
        .when(channel == "web_sms", F.lit("WEB_SMS"))
        .when((sender == "web_a") & channel.isNull(), F.lit("WEB_A"))
        .when((sender == "web_b") & channel.isNull(), F.lit("WEB_B"))
        .otherwise(F.lit("NOT_NULL"))
    )


def _range_label(value: Column, ranges) -> Column:
    expr = None
    for label, lo, hi in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= lo)
        if hi is not None:
            cond = cond & (value <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def percentage_band(score: Column) -> Column:
    """Percentage lender's band of a score; null score gives null."""
    return F.when(score.isNotNull(), _range_label(score, rules.PERCENTAGE_BANDS))


def product_band(product_name: Column) -> Column:
    """Band a percentage-lender product bills; unknown products bill NO-SCORE."""
    m = F.create_map(*[x for k, v in rules.PRODUCT_BANDS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, product_name), F.lit("NO-SCORE"))


def percentage_rate(band: Column) -> Column:
    return F.when(band == "NO-SCORE", F.lit(rules.PERCENTAGE_RATE_NO_SCORE)).otherwise(
        F.lit(rules.PERCENTAGE_RATE)
    ).cast("decimal(9,6)")


def multichannel_score_range(sender: Column, score: Column, bound_code: Column) -> Column:
    """Score range of a multi-channel lead: web senders by score, others by bound code."""
    web = F.coalesce(_range_label(score, rules.WEB_SCORE_RANGES), F.lit("no_score"))
    bound = F.coalesce(
        F.try_element_at(
            F.create_map(*[x for k, v in rules.BOUND_CODE_SCORE_RANGES.items() for x in (F.lit(k), F.lit(v))]),
            bound_code,
        ),
        F.lit("other"),
    )
    return F.when(sender.isin(*rules.WEB_SENDERS), web).otherwise(bound)


def multichannel_lead_fee(sender: Column, score_range: Column) -> Column:
    """Per-lead fee of a qualified multi-channel verdict."""
    def lookup(table):
        m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
        return F.try_element_at(m, score_range)

    web = lookup(rules.WEB_LEAD_FEES)
    sms = lookup(rules.SMS_LEAD_FEES)
    fee = F.when(sender.isin(*rules.WEB_SENDERS), web).otherwise(sms)
    return F.coalesce(fee, F.lit(0)).cast("decimal(20,2)")


def risk_group(bound_code: Column) -> Column:
    m = F.create_map(*[x for k, v in rules.RISK_GROUPS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, F.substring(bound_code, -2, 2)), F.lit("other"))


def model_version(day: Column) -> Column:
    """Scoring model version in force on a day."""
    expr = None
    for version, first, last in rules.MODEL_VERSIONS:
        cond = F.lit(True)
        if first is not None:
            cond = cond & (day >= F.lit(first))
        if last is not None:
            cond = cond & (day <= F.lit(last))
        expr = F.when(cond, F.lit(version)) if expr is None else expr.when(cond, F.lit(version))
    return expr


def score_outside_band(version: Column, band: Column, score: Column) -> Column:
    """True when the score is null or outside the band's valid range for the version,
    or the band has no range at all."""
    inside = F.lit(False)
    for v, b, lo, hi in rules.VALID_BAND_SCORES:
        cond = (version == v) & (band == b) & (score >= lo)
        if hi is not None:
            cond = cond & (score <= hi)
        inside = inside | F.coalesce(cond, F.lit(False))
    return score.isNull() | ~inside


def tiered_gross_fee(product_type: Column, score_band: Column, loan_amount: Column) -> Column:
    """Tiered bank's gross fee (VAT included) by product, band and amount cap; else 0."""
    expr = F.when(product_type == "CC", F.lit(rules.CARD_GROSS_FEE))
    for band, cap, low_fee, high_fee in rules.TIERED_LOAN_FEES:
        is_band = (product_type == "UPL") & (score_band == band)
        if cap is None:
            expr = expr.when(is_band, F.lit(low_fee))
        else:
            expr = expr.when(is_band & (loan_amount <= F.lit(cap)), F.lit(low_fee))
            expr = expr.when(is_band & (loan_amount > F.lit(cap)), F.lit(high_fee))
    return F.coalesce(expr, F.lit(0)).cast("decimal(20,2)")


def offer_product_type(bound_code: Column) -> Column:
    """CC when the first space-separated token of the bound code is CC, else UPL."""
    return F.when(F.split_part(bound_code, F.lit(" "), F.lit(1)) == "CC", F.lit("CC")).otherwise(F.lit("UPL"))


def offer_receiver(bank_code: Column, bound_code: Column) -> Column:
    """HQ for the head-office partner, or the main partner with a head-office bound code; else TP."""
    hq_code = bound_code.isin(*rules.HQ_BOUND_CODES) | bound_code.startswith(rules.HQ_BOUND_PREFIX)
    return F.when(
        (bank_code == rules.TIER_BANK_HO) | ((bank_code == rules.TIER_BANK) & F.coalesce(hq_code, F.lit(False))),
        F.lit("HQ"),
    ).otherwise(F.lit("TP"))


def card_class(card_category: Column) -> Column:
    up = F.upper(card_category)
    return F.when(up.contains("GOLD"), F.lit("GOLD")).when(up.contains("SILVER"), F.lit("SILVER")).otherwise(
        F.lit("OTHER")
    )


def activation_fee(telco_code: Column, has_lead: Column) -> Column:
    m = F.create_map(*[x for k, v in rules.ACTIVATION_FEES.items() for x in (F.lit(k), F.lit(v))])
    return F.when(has_lead, F.coalesce(F.try_element_at(m, telco_code), F.lit(0))).otherwise(F.lit(0)).cast(
        "decimal(20,2)"
    )
