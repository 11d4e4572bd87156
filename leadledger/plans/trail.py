"""Everything that any system recorded about a lead, as one list of events.

Systems know a lead by different keys: its id, the carrier's id or its token.  Their
records are stacked as events under the key they carry and meet the leads in a single
join on the key's kind and value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.core import canonical_id, upper_trim
from ..sources.tables import Tables
from . import tiered
from .cards import forwarded_gateway_ids


def utc_midnight(day: Column) -> Column:
    """The instant at which a day begins in UTC, whatever the session time zone."""
    return F.from_utc_timestamp(day.cast("timestamp"), F.current_timezone())


def lead_events(t: Tables) -> DataFrame:
    """(kind, key, event_at, event, ref) of every record that names a lead: by its id ('lead'), the carrier's id ('telco') or its token."""
    def events(df: DataFrame, kind: str, key: Column | str, at: Column | str, event: str, ref: Column | str | None = None) -> DataFrame:
        column = lambda c: F.col(c) if isinstance(c, str) else F.lit(None) if c is None else c
        return df.select(F.lit(kind).alias("kind"), column(key).cast("string").alias("key"), column(at).alias("event_at"),
                         F.lit(event).alias("event"), column(ref).cast("string").alias("ref"))

    applied = t.applications.select("application_id", "lead_unique_token")
    contracts = tiered.recon_tiered_products_df(t.leads, t.product_statement, None)
    known = canonical_id("lead_id")
    return reduce(DataFrame.unionByName, [
        events(t.leads, "lead", "lead_id", "created_at", "created"),
        events(t.leads, "lead", "lead_id", "sent_at", "sent"),
        events(t.registrations, "lead", "lead_id", "created_at", "registered", "registration_id"),
        events(t.lead_feedback, "lead", known, utc_midnight(F.col("month")), "verdict", upper_trim("qualify")),
        events(t.loan_disbursals, "lead", known, utc_midnight(F.try_to_date(F.col("disbursed_date"), "yyyy-MM-dd")), "disbursed", "contract_no"),
        events(t.disbursal_statement, "lead", known, "disbursed_date", "disbursed"),
        events(contracts, "lead", "lead_id", utc_midnight(F.col("disbursed_date")), "disbursed", "contract_no"),
        events(forwarded_gateway_ids(t.gateway_requests), "telco", "telco_lead_id", "created_at", "forwarded", "id"),
        events(t.applications, "token", "lead_unique_token", "lead_created_at", "applied", "application_id"),
        events(t.esignatures.filter(F.col("status") == "signed"), "token", "lead_unique_token", "signed_at", "signed", "application_id"),
        events(t.cards, "token", "lead_unique_token", "issued_at", "issued", "card_no"),
        events(t.cards, "token", "lead_unique_token", "active_at", "activated", "card_no"),
        events(t.offers.join(applied, "application_id"), "token", "lead_unique_token", "created_at", "offered", "offer_id"),
        events(t.pushes.join(applied, "application_id"), "token", "lead_unique_token", "created_at", "pushed", "type"),
    ]).dropna(subset=["key", "event_at"])


def lead_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded event of each lead with its time and reference, to answer a partner's questions about single leads."""
    t = Tables(spark, data_dir)
    keys = t.leads.select("lead_id", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("key"))
        for kind, c in (("lead", "lead_id"), ("telco", "telco_lead_id"), ("token", "unique_token"))]))).dropna()
    return lead_events(t).join(keys, ["kind", "key"]).select("lead_id", "event_at", "event", "ref").distinct()
