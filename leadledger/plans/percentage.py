"""Percentage-fee lender: the lender pays a share of every disbursed loan.

Monthly job: conform the statement, match each contract to the lead on its
(lead id, send day), re-band the lead from its score, move contracts whose
billed product band disagrees with ours to the phone's latest lead, apply the
rate of the band and report the variance against the lender's commission.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions import attributes as A
from ..functions.core import MONEY, canonical_id, money, round_money, with_vat
from ..operators.matching import latest_per_key, rows_with_keys
from ..operators.shaping import with_total
from ..sources.landed import read_by_heading
from ..sources.tables import Tables
from .leads import prepare_leads
from .periods import resolve


STATEMENT_FILE = ("lead_id STRING, sent_date STRING, address STRING, loan_amount DOUBLE, commission DOUBLE, product_name STRING, "
                  "disbursed_date STRING, contract_no STRING")


def statement_files(spark: SparkSession, path: str, report_path: str | None = None) -> DataFrame:
    """The landed statement files of all months as one table, whatever form and order their headings have.  Months that
    lack a heading are left out; with `report_path`, they are listed there with what they lack."""
    rows, aside = read_by_heading(spark, path, rules.STATEMENT_HEADINGS, STATEMENT_FILE, "statement_month")
    if report_path is not None:
        aside.write.mode("overwrite").parquet(report_path)
    return rows


def conform_loan_statement_df(raw: DataFrame) -> DataFrame:
    """Typed statement rows: canonical ids, parsed days, decimal money and a validity flag.
    Every raw row is kept; `is_valid` marks rows usable for matching."""
    sent_at = F.try_to_timestamp(F.col("sent_date"), F.lit("yyyy-MM-dd HH:mm:ss"))
    out = raw.select(
        canonical_id("lead_id").alias("lead_id"),
        F.to_date(sent_at).alias("sent_day"),
        F.trunc(F.to_date(sent_at), "month").alias("batch_month"),
        "address",
        money("loan_amount").alias("loan_amount"),
        money("commission").alias("commission"),
        "product_name",
        F.try_to_date(F.col("disbursed_date"), "yyyy-MM-dd").alias("disbursed_date"),
        "contract_no",
        "statement_month",
    ).withColumn("disbursed_month", F.trunc("disbursed_date", "month"))
    valid = (
        F.col("lead_id").isNotNull() & F.col("sent_day").isNotNull()
        & F.col("disbursed_date").isNotNull() & F.col("loan_amount").isNotNull()
    )
    return out.withColumn("is_valid", valid).select(
        "lead_id", "sent_day", "batch_month", "address", "loan_amount", "commission", "product_name",
        "disbursed_date", "disbursed_month", "contract_no", "statement_month", "is_valid",
    )


def conform_loan_statement(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """The percentage lender's statement rows in a typed schema, with rows that do not parse flagged.
    With `quarantine_path`, the rows that do not parse are also written there."""
    conformed = conform_loan_statement_df(Tables(spark, data_dir).loan_disbursals)
    if quarantine_path is not None:
        conformed.filter(~F.col("is_valid")).write.mode("overwrite").parquet(quarantine_path)
    return conformed


def statement_rows(loan_disbursals: DataFrame, period: _dt.date | None) -> DataFrame:
    """Distinct statement rows of one month (all months when period is None), keyed for matching."""
    df = loan_disbursals
    if period is not None:
        df = df.filter(F.col("statement_month") == F.lit(period))
    return df.distinct().select(
        "contract_no", "product_name", "statement_month",
        F.col("lead_id").alias("raw_lead_id"),
        canonical_id("lead_id").alias("statement_lead_id"),
        F.try_to_date(F.substring("sent_date", 1, 10), "yyyy-MM-dd").alias("sent_day"),
        money("loan_amount").alias("loan_amount"),
        money("commission").alias("commission"),
        "disbursed_date",
    )


def banded_leads(leads: DataFrame) -> DataFrame:
    """Percentage-lender leads with the score used and its band."""
    p = prepare_leads(leads.filter(F.col("bank_code") == rules.PCT_LENDER), ["score_used", "sent_day"])
    return p.select(
        "lead_id", "phone_number", "telco_code", "sent_day", "sent_at",
        F.col("score_used").alias("score"),
        A.percentage_band(F.col("score_used")).alias("band"),
    )


def match_statement_exact_df(leads: DataFrame, loan_disbursals: DataFrame, period: _dt.date | None = None) -> DataFrame:
    """Every distinct statement row with the leads of equal id and UTC send day; unmatched
    rows appear once with null lead columns."""
    s = statement_rows(loan_disbursals, period)
    # Leads are cut to the statement's ids before they are parsed and banded.
    ids = s.select(F.col("statement_lead_id").alias("lead_id")).filter(F.col("lead_id").isNotNull()).distinct()
    l = banded_leads(leads.join(ids, "lead_id", "left_semi")).filter(F.col("sent_at").isNotNull()).select(
        "lead_id", F.col("sent_day").alias("_lead_day"), "phone_number", "telco_code", "score", "band"
    )
    j = s.join(
        l, (s["statement_lead_id"] == l["lead_id"]) & (s["sent_day"] == l["_lead_day"]), "left"
    ).drop("_lead_day")
    return j.withColumn("matched", F.col("lead_id").isNotNull())


def match_statement_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement rows of every month matched to leads on (lead id, send day), residue kept."""
    t = Tables(spark, data_dir)
    return match_statement_exact_df(t.leads, t.loan_disbursals).select(
        "contract_no", "statement_lead_id", "sent_day", "lead_id", "phone_number", "telco_code", "matched"
    )


def reattribute(matched: DataFrame, leads: DataFrame) -> DataFrame:
    """Move matched rows whose band differs from the billed product band to their
    phone's latest lead, taking its id, send day, score and band."""
    m = matched.withColumn("product_band", A.product_band(F.col("product_name")))
    needs = F.col("matched") & ~F.col("band").eqNullSafe(F.col("product_band")) & F.col("phone_number").isNotNull()
    m = m.withColumn("_needs", needs)
    # Only phones of contracts that move need their latest lead: the lead log is cut to
    # those phones (a statement-sized key set) before it is aggregated.
    phones = m.filter(F.col("_needs")).select("phone_number").distinct()
    candidates = rows_with_keys(banded_leads(leads).filter(F.col("sent_at").isNotNull()), phones, "phone_number", "lead_id")
    latest = latest_per_key(
        candidates, "phone_number", ["sent_day", "lead_id"], ["score", "band", "telco_code"], prefix="_r_",
    ).withColumnRenamed("phone_number", "_r_phone")
    j = m.join(latest, (m["phone_number"] == latest["_r_phone"]) & m["_needs"], "left")
    moved = F.col("_r_lead_id").isNotNull()
    return j.select(
        *[c for c in m.columns if c not in ("lead_id", "sent_day", "score", "band", "telco_code", "_needs")],
        F.when(moved, F.col("_r_lead_id")).otherwise(F.col("lead_id")).alias("lead_id"),
        F.when(moved, F.col("_r_sent_day")).otherwise(F.col("sent_day")).alias("sent_day"),
        F.when(moved, F.col("_r_score")).otherwise(F.col("score")).alias("score"),
        F.when(moved, F.col("_r_band")).otherwise(F.col("band")).alias("band"),
        F.when(moved, F.col("_r_telco_code")).otherwise(F.col("telco_code")).alias("telco_code"),
        moved.alias("reattributed"),
    )


def reattribute_band_mismatches_df(leads: DataFrame, loan_disbursals: DataFrame, period: _dt.date | None = None) -> DataFrame:
    m = match_statement_exact_df(leads, loan_disbursals, period).filter(F.col("matched"))
    r = reattribute(m, leads)
    return r.select("contract_no", "lead_id", "sent_day", F.col("score").cast("int").alias("score"), "band",
                    "product_band", "reattributed")


def reattribute_band_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched contracts of every month, moved to the phone's latest lead where the billed band disagrees."""
    t = Tables(spark, data_dir)
    return reattribute_band_mismatches_df(t.leads, t.loan_disbursals)


def recon_percentage_loans_df(leads: DataFrame, loan_disbursals: DataFrame, period: _dt.date | None) -> DataFrame:
    """The month's ledger: one row per distinct statement row with the applied rate,
    the recomputed fee and its variance against the billed commission.
    With period None every month is reconciled at once (the backfill)."""
    m = match_statement_exact_df(leads, loan_disbursals, period)
    r = reattribute(m, leads)
    status = (
        F.when(~F.col("matched"), F.lit("unmatched"))
        .when(F.col("reattributed"), F.lit("reattributed"))
        .otherwise(F.lit("matched"))
    )
    rate = A.percentage_rate(F.col("band"))
    fee = round_money(F.col("loan_amount") * rate)
    return r.select(
        "contract_no", "lead_id", "phone_number", "band", "product_band", "loan_amount", "commission",
        rate.alias("fee_rate"), fee.alias("recomputed_fee"),
        (fee - F.col("commission")).cast(MONEY).alias("variance"),
        status.alias("status"),
        "statement_month", "telco_code", "sent_day", "disbursed_date", "product_name",
    )


LEDGER_COLUMNS = ["contract_no", "lead_id", "phone_number", "band", "product_band", "loan_amount",
                  "commission", "fee_rate", "recomputed_fee", "variance", "status"]


def recon_percentage_loans(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Monthly ledger of the percentage lender (default: the close month)."""
    t = Tables(spark, data_dir)
    p = resolve(t, period)
    return recon_percentage_loans_df(t.leads, t.loan_disbursals, p).select(*LEDGER_COLUMNS)


def fee_variance_df(ledger: DataFrame) -> DataFrame:
    """Per (band, product) sums of the ledger, plus one grand-total row; labels are never summed."""
    g = with_total(ledger, ["band", "product_name"], [
        F.count(F.lit(1)).alias("disbursals"),
        F.sum("loan_amount").alias("loan_amount"),
        F.sum("recomputed_fee").alias("recomputed_fee"),
        F.sum("commission").alias("billed_fee"),
    ])
    return g.select(
        "band", "product_name", "disbursals",
        F.col("loan_amount").cast(MONEY).alias("loan_amount"),
        F.col("recomputed_fee").cast(MONEY).alias("recomputed_fee"),
        F.col("billed_fee").cast(MONEY).alias("billed_fee"),
        with_vat(F.col("billed_fee"), 2).alias("billed_with_vat"),
        (F.col("recomputed_fee") - F.col("billed_fee")).cast(MONEY).alias("variance"),
    )


def fee_variance(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Recomputed less billed fee of the percentage lender per band and product, with a grand total."""
    t = Tables(spark, data_dir)
    p = resolve(t, period)
    return fee_variance_df(recon_percentage_loans_df(t.leads, t.loan_disbursals, p))
