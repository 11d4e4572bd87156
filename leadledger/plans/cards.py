"""Card partner: billed per activated card (by carrier), per first issued card,
and per issued card whose application had a successful drop-off reminder.

Applications are bridged to carrier lead ids through their offer checks, and
leads are resolved by (carrier id, phone) when an id exists, else by phone.
Candidates are pre-aggregated to one row per key before any join, so a phone
shared by many leads never multiplies rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions import attributes as A
from ..functions.core import MONEY, add_months, in_month, upper_trim, utc_day, utc_instant, utc_month
from ..operators.matching import join_dealt, rows_with_keys
from ..operators.shaping import write_routes
from ..sources.sinks import append_new_keys, table_exists
from ..sources.storage import materialize
from ..sources.tables import Tables
from .periods import resolve

OFFER_SCHEMA = "struct<other: struct<lead_id: string>>"
GATEWAY_SCHEMA = "struct<lead_id: string>"


def _in_period(ts: str, period: _dt.date | None) -> Column:
    """The instant falls in the period's UTC month; with no period, any non-null instant."""
    return F.col(ts).isNotNull() if period is None else in_month(ts, period)


def _integer_text(c: Column) -> Column:
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint"))


def offer_telco_lead_id(result: Column | str = "result") -> Column:
    """Carrier lead id recorded in an offer check's JSON result (`$.other.lead_id`)."""
    parsed = F.from_json(F.col(result) if isinstance(result, str) else result, OFFER_SCHEMA)
    return _integer_text(parsed["other"]["lead_id"])


def gateway_telco_lead_id(param: Column | str = "downstream_param") -> Column:
    parsed = F.from_json(F.col(param) if isinstance(param, str) else param, GATEWAY_SCHEMA)
    return _integer_text(parsed["lead_id"])


# ---------------------------------------------------------------- bridges

def bridge_application_to_telco_lead_df(offers: DataFrame) -> DataFrame:
    return (
        offers.select("application_id", offer_telco_lead_id("result").alias("telco_lead_id"))
        .filter(F.col("telco_lead_id").isNotNull())
        .distinct()
    )


def bridge_application_to_telco_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application with the carrier lead ids recorded in its offer checks."""
    return bridge_application_to_telco_lead_df(Tables(spark, data_dir).offers)


def smallest_telco_lead_id(offers: DataFrame) -> DataFrame:
    """One row per application that has a carrier id: the smallest one."""
    return (
        offers.select("application_id", offer_telco_lead_id("result").alias("telco_lead_id"))
        .filter(F.col("telco_lead_id").isNotNull())
        .groupBy("application_id").agg(F.min("telco_lead_id").alias("telco_lead_id"))
    )


def first_application_per_token(applications: DataFrame) -> DataFrame:
    """The application with the smallest id for each lead token."""
    return applications.groupBy("lead_unique_token").agg(
        F.min(F.struct("application_id", "lead_phone_number", "lead_created_at", "utm_campaign",
                       "lead_telco_code")).alias("_app")
    ).select(
        "lead_unique_token",
        F.col("_app.application_id").alias("application_id"),
        F.col("_app.lead_phone_number").alias("lead_phone_number"),
        F.col("_app.lead_created_at").alias("lead_created_at"),
        F.col("_app.utm_campaign").alias("utm_campaign"),
        F.col("_app.lead_telco_code").alias("lead_telco_code"),
    )


def resolve_leads_best(apps: DataFrame, leads: DataFrame) -> DataFrame:
    """For applications carrying (telco_lead_id, lead_phone_number): the largest matching
    card-partner lead id and its carrier.  With a carrier id only (id, phone) matches count;
    without one, leads on the phone.  Candidates are reduced to one row per join
    key before joining."""
    # The lead log is cut to the applications' keys (a set the size of the month's
    # applications) before it is aggregated.
    id_keys = apps.filter(F.col("telco_lead_id").isNotNull() & F.col("lead_phone_number").isNotNull()).select(
        "telco_lead_id", F.col("lead_phone_number").alias("phone_number")
    ).distinct()
    phone_keys = apps.filter(F.col("telco_lead_id").isNull() & F.col("lead_phone_number").isNotNull()).select(
        F.col("lead_phone_number").alias("phone_number")
    ).distinct()
    own = leads.filter(F.col("bank_code") == rules.CARD_BANK)
    by_id = own.filter(F.col("telco_lead_id").isNotNull() & F.col("phone_number").isNotNull()).join(id_keys, ["telco_lead_id", "phone_number"], "left_semi").groupBy(
        "telco_lead_id", "phone_number"
    ).agg(F.max(F.struct("lead_id", "telco_code")).alias("_id_best")).withColumnRenamed(
        "telco_lead_id", "_k_tlid").withColumnRenamed("phone_number", "_k_phone1")
    by_phone = (
        rows_with_keys(own.filter(F.col("phone_number").isNotNull()), phone_keys, "phone_number", "lead_id")
        .groupBy("phone_number").agg(F.max(F.struct("lead_id", "telco_code")).alias("_ph_best"))
        .withColumnRenamed("phone_number", "_k_phone2")
    )
    has_id = F.col("telco_lead_id").isNotNull()
    a = apps.join(
        by_id, (apps["telco_lead_id"] == by_id["_k_tlid"]) & (apps["lead_phone_number"] == by_id["_k_phone1"]), "left"
    )
    a = a.join(by_phone, (a["lead_phone_number"] == by_phone["_k_phone2"]) & a["telco_lead_id"].isNull(), "left")
    best = F.when(has_id, F.col("_id_best")).otherwise(F.col("_ph_best"))
    return a.withColumn("_best", best).drop("_id_best", "_ph_best", "_k_tlid", "_k_phone1", "_k_phone2")


def resolve_card_leads_df(applications: DataFrame, offers: DataFrame, leads: DataFrame) -> DataFrame:
    """Every (application, matching lead) pair; applications without a lead appear once."""
    apps = applications.select("application_id", "lead_phone_number").join(
        smallest_telco_lead_id(offers), "application_id", "left"
    )
    cb = leads.filter((F.col("bank_code") == rules.CARD_BANK) & F.col("phone_number").isNotNull())
    by_id = cb.filter(F.col("telco_lead_id").isNotNull()).select(
        F.col("telco_lead_id").alias("_k_tlid"), F.col("phone_number").alias("_k_phone"), F.col("lead_id")
    )
    by_phone = cb.select(F.col("phone_number").alias("lead_phone_number"), F.col("lead_id"))
    with_id = apps.filter(F.col("telco_lead_id").isNotNull())
    without = apps.filter(F.col("telco_lead_id").isNull())
    m1 = with_id.join(
        by_id, (with_id["telco_lead_id"] == by_id["_k_tlid"]) & (with_id["lead_phone_number"] == by_id["_k_phone"]),
        "left",
    ).select("application_id", "telco_lead_id", "lead_id", F.lit("carrier_id").alias("method"))
    # A placeholder phone pairs each of its applications with each of its leads.
    m2 = join_dealt(without, by_phone, "lead_phone_number", "lead_id").select(
        "application_id", "telco_lead_id", "lead_id", F.lit("phone").alias("method")
    )
    return m1.unionByName(m2)


def resolve_card_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lead of each card application: carrier id plus phone when an id exists, else phone only."""
    t = Tables(spark, data_dir)
    return resolve_card_leads_df(t.applications, t.offers, t.leads)


# ---------------------------------------------------------------- activation billing

def recon_card_activation_df(applications: DataFrame, cards: DataFrame, offers: DataFrame, leads: DataFrame,
                             period: _dt.date) -> DataFrame:
    """One row per card activated in the month, priced by the resolved lead's carrier."""
    c = cards.filter(_in_period("active_at", period)).distinct()
    apps = first_application_per_token(applications).join(smallest_telco_lead_id(offers), "application_id", "left")
    j = c.join(apps, "lead_unique_token", "left")
    j = resolve_leads_best(j, leads)
    has_lead = F.col("_best.lead_id").isNotNull()
    return j.select(
        "card_no", "application_id", "telco_lead_id",
        F.col("_best.lead_id").alias("lead_id"), F.col("_best.telco_code").alias("telco_code"),
        utc_day("active_at").alias("activated_date"),
        A.activation_fee(F.col("_best.telco_code"), has_lead).alias("fee"),
        "lead_created_at", "lead_phone_number", "lead_unique_token", utc_month("active_at").alias("period"),
    )


ACTIVATION_COLUMNS = ["card_no", "application_id", "telco_lead_id", "lead_id", "telco_code", "activated_date", "fee"]


def _activation(spark, data_dir, period):
    t = Tables(spark, data_dir)
    return recon_card_activation_df(t.applications, t.cards, t.offers, t.leads, resolve(t, period))


def recon_card_activation(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Card-activation billing for one month (default: the close month)."""
    return _activation(spark, data_dir, period).select(*ACTIVATION_COLUMNS)


def route_ledger_by_carrier_df(ledger: DataFrame) -> DataFrame:
    route = F.when(F.col("telco_code").isin(*rules.CARRIERS), F.col("telco_code")).otherwise(F.lit("unrouted"))
    return ledger.select("card_no", route.alias("route"), "lead_id", "fee")


def route_ledger_by_carrier(spark: SparkSession, data_dir: str, period=None, path: str | None = None) -> DataFrame:
    """Activation ledger rows labelled with their carrier route; rows of no carrier are 'unrouted'.
    With `path`, each route is also written as its own output folder."""
    routed = route_ledger_by_carrier_df(_activation(spark, data_dir, period))
    if path is not None:
        write_routes(routed, path)
    return routed


def activation_cycle_summary_df(ledger: DataFrame) -> DataFrame:
    """Cards and fees per (carrier, activation cycle, lead month), plus a TOTAL per carrier."""
    d = ledger.withColumns(
        {
            "cycle": F.concat(
                F.date_format(F.trunc("activated_date", "month"), "dd.MM.yyyy"), F.lit(" - "),
                F.date_format(F.last_day("activated_date"), "dd.MM.yyyy"),
            ),
            "lead_month": utc_month("lead_created_at"),
        }
    )
    g = d.groupBy("telco_code", "cycle", "lead_month").agg(
        F.count(F.lit(1)).alias("cards"), F.sum("fee").cast(MONEY).alias("amount")
    )
    tot = d.groupBy("telco_code").agg(F.count(F.lit(1)).alias("cards"), F.sum("fee").cast(MONEY).alias("amount"))
    tot = tot.select("telco_code", F.lit("TOTAL").alias("cycle"), F.lit(None).cast("date").alias("lead_month"),
                     "cards", "amount")
    return g.unionByName(tot)


def activation_cycle_summary(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Activated cards times unit price per activation cycle and lead month, per carrier, with totals."""
    return activation_cycle_summary_df(_activation(spark, data_dir, period))


def activation_candidates_df(applications: DataFrame, cards: DataFrame, offers: DataFrame,
                             period: _dt.date) -> DataFrame:
    start = add_months(period, -4)
    active = cards.filter((F.col("active_at") >= utc_instant(start)) & (F.col("active_at") < utc_instant(period)))
    a = applications.join(active.select("lead_unique_token").distinct(), "lead_unique_token", "left_semi").select(
        "application_id", F.lit(True).alias("in_a")
    )
    b = applications.filter(
        (F.col("uw_approved_date") >= F.lit(start)) & (F.col("uw_approved_date") < F.lit(add_months(period, -3)))
    ).select("application_id", F.lit(True).alias("in_b"))
    u = a.join(b, "application_id", "full_outer")
    return u.join(smallest_telco_lead_id(offers), "application_id", "left").select(
        "application_id", "telco_lead_id",
        F.coalesce("in_a", F.lit(False)).alias("in_a"), F.coalesce("in_b", F.lit(False)).alias("in_b"),
    )


def activation_candidates(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Applications activated in the four months before the period, or approved four months before it."""
    t = Tables(spark, data_dir)
    return activation_candidates_df(t.applications, t.cards, t.offers, resolve(t, period))


# ---------------------------------------------------------------- gateway checks

def forwarded_gateway_ids(gateway_requests: DataFrame) -> DataFrame:
    return gateway_requests.filter(F.col("request_type") == "forward_lead").withColumn(
        "telco_lead_id", gateway_telco_lead_id("downstream_param")
    )


def trace_gateway_ids_df(gateway_requests: DataFrame, leads: DataFrame, offers: DataFrame) -> DataFrame:
    claimed = bridge_application_to_telco_lead_df(offers).select("telco_lead_id").distinct()
    fwd = forwarded_gateway_ids(gateway_requests).filter(F.col("telco_lead_id").isNotNull()).groupBy(
        "telco_lead_id"
    ).agg(F.min("created_at").alias("first_forwarded_at"))
    known = leads.filter(F.col("telco_lead_id").isNotNull()).groupBy("telco_lead_id").agg(
        F.min("lead_id").alias("lead_id")
    )
    j = claimed.join(fwd, "telco_lead_id", "left").join(known, "telco_lead_id", "left")
    return j.select("telco_lead_id", F.col("first_forwarded_at").isNotNull().alias("forwarded"),
                    "first_forwarded_at", "lead_id")


def trace_gateway_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier lead ids claimed through offer checks, checked against forwarded gateway requests."""
    t = Tables(spark, data_dir)
    return trace_gateway_ids_df(t.gateway_requests, t.leads, t.offers)


def gateway_ids_unknown_df(gateway_requests: DataFrame, leads: DataFrame) -> DataFrame:
    fwd = forwarded_gateway_ids(gateway_requests).filter(F.col("telco_lead_id").isNotNull())
    known = leads.filter(F.col("telco_lead_id").isNotNull()).select("telco_lead_id").distinct()
    return fwd.join(known, "telco_lead_id", "left_anti").select("id", "created_at", "client_code", "telco_lead_id")


def gateway_ids_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forwarded gateway requests whose carrier lead id is not in our lead log."""
    t = Tables(spark, data_dir)
    return gateway_ids_unknown_df(t.gateway_requests, t.leads)


def gateway_unparsed_requests_df(gateway_requests: DataFrame) -> DataFrame:
    """Forwarded requests per client and UTC month, and how many of them carry no readable
    carrier id (null, malformed or id-less parameters): they can never be traced."""
    f = forwarded_gateway_ids(gateway_requests)
    return f.groupBy("client_code", utc_month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("forwarded"), F.count_if(F.col("telco_lead_id").isNull()).alias("unparsed")
    )


def gateway_unparsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forwarded gateway requests per client and month, with the number whose carrier id cannot be read."""
    return gateway_unparsed_requests_df(Tables(spark, data_dir).gateway_requests)


# ---------------------------------------------------------------- issuance billing

def first_cards(cards: DataFrame) -> DataFrame:
    """Per lead token, every distinct card with the token's earliest issue time (ties kept)."""
    c = cards.filter(F.col("issued_at").isNotNull()).distinct()
    first = c.groupBy("lead_unique_token").agg(F.min("issued_at").alias("issued_at"))
    return c.join(first, ["lead_unique_token", "issued_at"], "left_semi")


def first_card_per_lead_df(cards: DataFrame) -> DataFrame:
    return first_cards(cards).select("lead_unique_token", "card_no", "issued_at", "card_category")


def first_card_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest issued card of each lead token, ties kept."""
    return first_card_per_lead_df(Tables(spark, data_dir).cards)


def _offer_by_token(leads: DataFrame, tokens: DataFrame | None = None) -> DataFrame:
    """One row per card-partner lead token: whether any lead on it carries the card offer,
    and the lead id that decides it.  With `tokens`, only those tokens are looked at."""
    cb = leads.filter((F.col("bank_code") == rules.CARD_BANK) & F.col("unique_token").isNotNull())
    if tokens is not None:
        cb = cb.join(tokens.select(F.col("lead_unique_token").alias("unique_token")).distinct(), "unique_token",
                     "left_semi")
    return cb.groupBy("unique_token").agg(
        F.max(F.struct((F.col("bound_code") == rules.CARD_OFFER_CODE).alias("is_offer"), "lead_id",
                       "bound_code")).alias("_lead")
    ).withColumnRenamed("unique_token", "_token")


def classify_card_class_df(cards: DataFrame, leads: DataFrame) -> DataFrame:
    c = cards.distinct()
    t = _offer_by_token(leads)
    j = c.join(t, c["lead_unique_token"] == t["_token"], "left")
    channel = (
        F.when(F.col("_token").isNull(), F.lit("digital"))
        .when(F.coalesce(F.col("_lead.is_offer"), F.lit(False)), F.lit("sms_offer"))
        .otherwise(F.lit("sms_no_offer"))
    )
    return j.select("card_no", A.card_class(F.col("card_category")).alias("card_class"), channel.alias("offer_channel"))


def classify_card_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card class and offer channel of every issued card."""
    t = Tables(spark, data_dir)
    return classify_card_class_df(t.cards, t.leads)


def recon_card_issuance_df(applications: DataFrame, cards: DataFrame, leads: DataFrame,
                           period: _dt.date) -> DataFrame:
    """First cards of each token issued in the month, referrals excluded, at the flat issuance fee."""
    fc = first_cards(cards).filter(_in_period("issued_at", period))
    apps = first_application_per_token(applications)
    j = fc.join(apps, "lead_unique_token", "left")
    j = j.filter(~F.coalesce(F.lower(F.col("utm_campaign")).startswith("referral"), F.lit(False)))
    t = _offer_by_token(leads, fc.select("lead_unique_token"))
    j = j.join(t, j["lead_unique_token"] == t["_token"], "left")
    channel = (
        F.when(F.col("_token").isNull(), F.lit("digital"))
        .when(F.coalesce(F.col("_lead.is_offer"), F.lit(False)), F.lit("sms_offer"))
        .otherwise(F.lit("sms_no_offer"))
    )
    return j.select(
        "card_no", "lead_unique_token", "application_id", F.col("_lead.lead_id").alias("lead_id"),
        A.card_class(F.col("card_category")).alias("card_class"), channel.alias("channel"),
        utc_day("issued_at").alias("issued_date"), F.lit(rules.ISSUANCE_FEE).cast(MONEY).alias("commission"),
        utc_month("issued_at").alias("period"),
    )


def recon_card_issuance(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Card-issuance billing for one month (default: the close month)."""
    t = Tables(spark, data_dir)
    return recon_card_issuance_df(t.applications, t.cards, t.leads, resolve(t, period)).drop("period")


def conform_card_ledger_feed_df(issuance: DataFrame) -> DataFrame:
    """Partner-safe card ledger: the token stands in the phone column; no personal data."""
    return issuance.select(
        "card_no", F.col("lead_unique_token").alias("phone_number"), "lead_id", "card_class", "channel",
        "issued_date", "commission",
    )


def conform_card_ledger_feed(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """The issuance ledger as sent to the card partner, without personal columns."""
    return conform_card_ledger_feed_df(recon_card_issuance(spark, data_dir, period))


def card_issuance_summary_df(issuance: DataFrame) -> DataFrame:
    """Issued cards and commission by channel and card class."""
    return issuance.groupBy("channel", "card_class").agg(
        F.count(F.lit(1)).alias("cards"), F.sum("commission").cast(MONEY).alias("commission")
    )


def card_issuance_summary(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Issued cards and commission of the month by channel and card class."""
    t = Tables(spark, data_dir)
    return card_issuance_summary_df(recon_card_issuance_df(t.applications, t.cards, t.leads, resolve(t, period)))


# ---------------------------------------------------------------- drop-off billing

def qualifying_pushes(pushes: DataFrame) -> DataFrame:
    """Distinct pushes that count under the partner's drop-off rules."""
    tx = F.col("transaction_id")
    return pushes.distinct().filter(
        (F.col("type") == "push_app") & (upper_trim("status") == "SUCCESS")
        & (F.col("created_at") >= utc_instant(rules.DROPOFF_PUSH_START))
        & tx.isNotNull() & ~tx.startswith("success:") & ~tx.startswith("failure:")
    )


def dropoff_qualifying_pushes_df(pushes: DataFrame) -> DataFrame:
    q = qualifying_pushes(pushes)
    first = q.groupBy("application_id").agg(F.min("created_at").alias("first_push_at"))
    return q.join(first, "application_id").select("application_id", "created_at", "transaction_id", "first_push_at")


def dropoff_qualifying_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-off pushes that count for billing, with each application's first one."""
    return dropoff_qualifying_pushes_df(Tables(spark, data_dir).pushes)


def without_billed(ledger: DataFrame, history: DataFrame, period: _dt.date) -> DataFrame:
    """The ledger of `period` without cards that `history` (card_no, period) bills for an earlier month.  The month's
    own entries don't count, so a rerun gives the same ledger."""
    earlier = history.filter(F.col("period") < F.lit(period)).select("card_no")
    return ledger.join(earlier, "card_no", "left_anti")


def recon_dropoff_df(applications: DataFrame, cards: DataFrame, pushes: DataFrame, period: _dt.date,
                     history: DataFrame | None = None) -> DataFrame:
    """First-issued cards of the month whose application had a qualifying push before the
    card was issued; cards in the billed history of an earlier month are left out."""
    fc = first_cards(cards).filter(_in_period("issued_at", period))
    apps = first_application_per_token(applications).select("lead_unique_token", "application_id")
    # Applications compress well in their files, which Spark would take for a list small enough for every task.
    j = fc.join(apps.hint("merge"), "lead_unique_token")
    first_push = qualifying_pushes(pushes).groupBy("application_id").agg(F.min("created_at").alias("_first_push"))
    j = j.join(first_push, "application_id").filter(F.col("_first_push") < F.col("issued_at"))
    out = j.select("card_no", "application_id", utc_day("issued_at").alias("issued_date"),
                   F.lit(rules.DROPOFF_FEE).cast(MONEY).alias("fee"), utc_month("issued_at").alias("period")).distinct()
    if history is not None:
        out = without_billed(out, history, period)
    return out


def recon_dropoff(spark: SparkSession, data_dir: str, period=None, history_path: str | None = None) -> DataFrame:
    """Drop-off billing for one month (default: the close month).  With `history_path`, the table of billed cards: those
    of earlier months are left out and the month's own are added, each once however often it runs."""
    t = Tables(spark, data_dir)
    p = resolve(t, period)
    known = history_path is not None and table_exists(spark, history_path)
    ledger = recon_dropoff_df(t.applications, t.cards, t.pushes, p, spark.read.parquet(history_path) if known else None)
    if history_path is not None:
        ledger = materialize(ledger)  # the history that it was checked against is about to grow
        append_new_keys(ledger.select("card_no", "period", "fee"), history_path, ["card_no"])
    return ledger.drop("period")


# ---------------------------------------------------------------- minimum-fee cohort

def exclusion_reasons(df: DataFrame) -> Column:
    """Ordered list of the exclusion rules an applicant breaks; comparisons ignore case
    and surrounding blanks, and null fields break nothing."""
    age = F.col("age")
    return F.filter(
        F.array(
            F.when((age < rules.MIN_AGE) | (age > rules.MAX_AGE), F.lit("age")),
            F.when(F.lower(F.trim("career")) == "unemployed", F.lit("unemployed")),
            F.when(F.lower(F.trim("salary_payment_type")) == "cash", F.lit("cash_salary")),
            F.when(F.col("verdict_group").isNotNull(), F.lit("bureau")),
        ),
        lambda x: x.isNotNull(),
    )


def ineligible_applicants_df(applications: DataFrame) -> DataFrame:
    return applications.select(
        "application_id", (F.col("age") + 1).cast("int").alias("reported_age"),
        exclusion_reasons(applications).alias("reasons"),
    ).withColumn("eligible", F.size("reasons") == 0)


def ineligible_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application with the exclusion rules it breaks, in rule order."""
    return ineligible_applicants_df(Tables(spark, data_dir).applications)


def excluded_but_activated_df(applications: DataFrame, cards: DataFrame) -> DataFrame:
    a = applications.filter(F.col("uw_approved_date").isNotNull()).select(
        "application_id", "lead_unique_token", exclusion_reasons(applications).alias("reasons")
    ).filter(F.size("reasons") > 0)
    act = cards.filter(F.col("active_at").isNotNull()).groupBy("lead_unique_token").agg(
        F.min("active_at").alias("first_active_at")
    )
    return a.join(act, "lead_unique_token").select("application_id", "first_active_at", "reasons")


def excluded_but_activated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved applicants excluded by the eligibility rules whose token activated a card anyway."""
    t = Tables(spark, data_dir)
    return excluded_but_activated_df(t.applications, t.cards)


def recon_minimum_fee_cohort_df(applications: DataFrame, cards: DataFrame, period: _dt.date) -> DataFrame:
    """Activation of carrier A's eligible cohort approved four months before the period,
    per lead month and activation month, with an ALL row per lead month."""
    cohort_month = add_months(period, -4)
    apps = applications.filter(
        (F.col("uw_approved_date") >= F.lit(cohort_month))
        & (F.col("uw_approved_date") < F.lit(add_months(cohort_month, 1)))
        & (F.col("lead_telco_code") == rules.TELCO_A)
    ).filter(F.size(exclusion_reasons(applications)) == 0)
    act = cards.filter(F.col("active_at").isNotNull() & (F.col("active_at") < utc_instant(period))).groupBy(
        "lead_unique_token"
    ).agg(F.min("active_at").alias("first_active_at"))
    j = apps.join(act, "lead_unique_token", "left").select(
        "application_id", utc_month("lead_created_at").alias("lead_month"),
        F.when(F.col("first_active_at").isNotNull(), F.date_format(utc_month("first_active_at"), "yyyy-MM"))
        .otherwise(F.lit("No-activate")).alias("activation_month"),
        F.col("first_active_at").isNotNull().alias("activated"),
    )

    def measures(g):
        return g.agg(
            F.count_distinct("application_id").alias("leads"),
            F.count_distinct(F.when(F.col("activated"), F.col("application_id"))).alias("activated"),
        )

    cells = measures(j.groupBy("lead_month", "activation_month"))
    alls = measures(j.groupBy("lead_month")).withColumn("activation_month", F.lit("ALL"))
    u = cells.unionByName(alls)
    rate = F.when(F.col("leads") > 0, F.bround(F.col("activated").cast("decimal(20,0)") / F.col("leads"), 4))
    return u.select("lead_month", "activation_month", "leads", "activated", rate.cast("decimal(9,4)").alias("rate"))


def recon_minimum_fee_cohort(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Minimum-fee check: activation rate of carrier A's eligible cohort approved four months earlier."""
    t = Tables(spark, data_dir)
    return recon_minimum_fee_cohort_df(t.applications, t.cards, resolve(t, period))
