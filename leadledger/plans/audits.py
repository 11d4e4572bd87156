"""Cross-table audits and overviews: missing billing keys, statement periods,
amount distributions, source attribution and person linking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions import attributes as A
from ..functions.core import MONEY, billing_period, blank_to_null, canonical_id, money, utc_month
from ..sources.tables import Tables

# (table, column, predicate of a bad row) checked by the null-key audit.
def _null_key_rules(t: Tables):
    return [
        ("loan_disbursals", "lead_id", t.loan_disbursals, canonical_id("lead_id").isNull()),
        ("leads", "phone_number", t.leads, blank_to_null("phone_number").isNull()),
        ("leads", "score_used", t.leads, A.score_used("score", "score_range").isNull()),
        ("applications", "lead_phone_number", t.applications, blank_to_null("lead_phone_number").isNull()),
        ("applications", "utm_campaign", t.applications, blank_to_null("utm_campaign").isNull()),
    ]


def null_key_audit_df(t: Tables) -> DataFrame:
    """Rows lacking a billing key, counted per checked column (one aggregate per table)."""
    out = None
    by_table: dict[str, list] = {}
    for table, column, df, bad in _null_key_rules(t):
        by_table.setdefault(table, [df, []])[1].append((column, bad))
    for table, (df, checks) in by_table.items():
        agg = df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count_if(bad).alias(c) for c, bad in checks])
        rows = agg.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_rows")) for c, _ in checks
            ])).alias("k"), "total_rows",
        ).select(F.lit(table).alias("table_name"), "k.column_name", "k.bad_rows", "total_rows")
        out = rows if out is None else out.unionByName(rows)
    return out


def null_key_audit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Counts of rows lacking a key needed for billing: lead id, phone, score or source.
    With `path`, the offending rows of each check are also written there."""
    if path is not None:
        write_null_key_rows(spark, data_dir, path)
    return null_key_audit_df(Tables(spark, data_dir))


def write_null_key_rows(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the offending rows of each check under `<path>/<table>.<column>`."""
    t = Tables(spark, data_dir)
    for table, column, df, bad in _null_key_rules(t):
        df.filter(bad).write.mode("overwrite").parquet(f"{path}/{table}.{column}")


def loan_statement_period_bounds_df(loan_disbursals: DataFrame) -> DataFrame:
    d = loan_disbursals.distinct().withColumn("_d", F.try_to_date(F.col("disbursed_date"), "yyyy-MM-dd")).filter(
        F.col("_d").isNotNull()
    )
    b = billing_period("_d")
    return d.select(
        "contract_no", b["period"].alias("period"), b["period_end"].alias("period_end"),
        b["prior_1"].alias("prior_1"), b["prior_2"].alias("prior_2"),
        (b["period"] == F.col("statement_month")).alias("in_statement"),
    )


def loan_statement_period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing period of each percentage-lender statement row, its bounds and the prior months it rereads."""
    return loan_statement_period_bounds_df(Tables(spark, data_dir).loan_disbursals)


def approx_amount_quantiles_df(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Quartiles and the 95th percentile of disbursed amounts per lender and month, from
    mergeable quantile sketches (rank error at most 1/accuracy of the group size)."""
    amounts = (
        t.loan_disbursals.distinct().select(F.lit(rules.PCT_LENDER).alias("lender"),
                                           F.col("statement_month").alias("month"), "loan_amount")
        .unionByName(t.disbursal_statement.distinct().select(F.lit(rules.MULTI_LENDER).alias("lender"),
                                                             F.col("statement_month").alias("month"), "loan_amount"))
        .unionByName(t.product_statement.distinct().select(F.lit(rules.TIER_BANK).alias("lender"),
                                                           F.col("statement_month").alias("month"), "loan_amount"))
        .filter(F.col("loan_amount").isNotNull() & (F.col("loan_amount") > 0))
    )
    q = F.percentile_approx("loan_amount", [0.25, 0.5, 0.75, 0.95], accuracy)
    return amounts.groupBy("lender", "month").agg(q.alias("_q")).select(
        "lender", "month", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])]
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of disbursed loan amounts per lender and month."""
    return approx_amount_quantiles_df(Tables(spark, data_dir))


def lead_source(source: Column, utm_source: Column, utm_campaign: Column) -> Column:
    """Marketing source of a web sign-up by ordered rules: the first that holds counts.  Directory links keep their own name.
    Case and outer blanks don't matter."""
    source, utm, campaign = (F.lower(F.trim(c)) for c in (source, utm_source, utm_campaign))
    return (
        F.when(source == "portal_a", F.lit("Portal A"))
        .when(source == "portal_b", F.lit("Portal B"))
        .when(utm.like("dir%"), utm)
        .when(utm == "affiliate_one", F.lit("Affiliate One"))
        .when(utm == "affiliate_two", F.lit("Affiliate Two"))
        .when(utm.like("%social%") | utm.like("chatbot%"), F.lit("Social"))
        .when(source == "android_app", F.lit("Android App"))
        .when((campaign == "message_push") | utm.like("msg%"), F.lit("Messaging"))
        .when(utm.like("search_ad%"), F.lit("Search Ads"))
        .when(utm == "mailing", F.lit("Mailing"))
        .when(utm.isin("native", "native.com"), F.lit("Native Ads"))
        .otherwise(F.lit("Others"))
    )


def registered_sources(registrations: DataFrame, otps: DataFrame) -> DataFrame:
    """Every registration with the marketing source that its own fields and its own one-time-password record give."""
    sources = registrations.join(otps, "otp_id", "left").withColumn(
        "lead_source", lead_source(F.col("source"), F.col("utm_source"), F.col("utm_campaign")))
    return sources.select("registration_id", "lead_id", "created_at", "lead_source")


def attributed_loans(leads: DataFrame, loan_disbursals: DataFrame, sources: DataFrame) -> DataFrame:
    """Each distinct disbursed loan with the latest registration of its lead, whose source it takes; null without one."""
    s = loan_disbursals.distinct().withColumn("_sid", canonical_id("lead_id"))
    l = leads.filter(F.col("bank_code") == rules.PCT_LENDER).select(F.col("lead_id").alias("_lead"))
    latest = sources.filter(F.col("lead_id").isNotNull()).groupBy(F.col("lead_id").alias("_lead")).agg(
        F.max(F.struct("created_at", "registration_id", "lead_source")).alias("_r"))
    known = l.join(latest, "_lead").select("_lead", "_r.registration_id", "_r.lead_source")
    return s.join(known, F.col("_sid") == F.col("_lead"), "left").drop("_sid", "_lead")


def attribute_lead_source_df(leads: DataFrame, loan_disbursals: DataFrame, registrations: DataFrame, otps: DataFrame) -> DataFrame:
    """Each distinct disbursed loan with the marketing source of its lead's latest registration: 'Others' where no rule
    holds, null where the lead never registered or is unknown for the lender."""
    loans = attributed_loans(leads, loan_disbursals, registered_sources(registrations, otps))
    return loans.select("contract_no", "statement_month", "lead_id", "lead_source")


def attribute_lead_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing source of each disbursed percentage-lender loan from its lead's web registration."""
    t = Tables(spark, data_dir)
    return attribute_lead_source_df(t.leads, t.loan_disbursals, t.registrations, t.otps)


def marketing_source_funnel_df(leads: DataFrame, loan_disbursals: DataFrame, registrations: DataFrame, otps: DataFrame) -> DataFrame:
    """Registrations, sent leads, loans and commission per registration month and source.  A loan counts once, at the
    registration it takes its source from, however late it was disbursed."""
    sources = registered_sources(registrations, otps)
    loans = attributed_loans(leads, loan_disbursals, sources).filter(F.col("registration_id").isNotNull())
    earned = loans.groupBy("registration_id").agg(F.count("*").alias("loans"), F.sum(money("commission")).alias("commission"))
    sent = leads.filter(F.col("sent_at").isNotNull()).select("lead_id", F.col("lead_id").alias("sent_lead"))
    return sources.join(earned, "registration_id", "left").join(sent, "lead_id", "left").groupBy(
        utc_month("created_at").alias("month"), "lead_source",
    ).agg(
        F.count("*").alias("registrations"), F.count_distinct("sent_lead").alias("sent_leads"),
        F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"), F.coalesce(F.sum("commission"), F.lit(0)).cast(MONEY).alias("commission"))


def marketing_source_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each marketing source brings: registrations, sent leads, disbursed loans and commission, by month."""
    t = Tables(spark, data_dir)
    return marketing_source_funnel_df(t.leads, t.loan_disbursals, t.registrations, t.otps)
