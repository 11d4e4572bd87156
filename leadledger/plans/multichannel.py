"""Multi-channel lender: billed per qualified lead on one carrier and per disbursal on the others.

Its monthly verdict files restate earlier verdicts, so a lead can appear in
several files; disbursals count only inside each sheet's attribution window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import rules
from ..functions import attributes as A
from ..functions.core import MONEY, add_months, canonical_id, money, upper_trim, utc_day, with_vat
from ..functions.words import format_money
from ..operators.sequence import number_rows
from ..operators.shaping import with_total
from ..sources.landed import read_landed
from ..sources.tables import Tables
from .leads import prepare_leads, sender_score_range_df
from .periods import resolve


def feedback_rows(lead_feedback: DataFrame) -> DataFrame:
    """Feedback with the canonical lead id and the verdict ('Y', 'N' or null)."""
    v = upper_trim("qualify")
    return lead_feedback.withColumns(
        {"lead_key": canonical_id("lead_id"), "verdict": F.when(v.isin("Y", "N"), v)}
    ).withColumnRenamed("lead_id", "raw_lead_id")


def _period(t: Tables, period) -> _dt.date:
    return resolve(t, period)


def multi_leads(leads: DataFrame) -> DataFrame:
    p = prepare_leads(leads.filter(F.col("bank_code") == rules.MULTI_LENDER), ["sender", "nid", "sent_day", "channel_v2"])
    return p.select("lead_id", "telco_code", "sender", "score", "bound_code", "score_range", "phone_number",
                    "nid", "sent_day", "channel_v2")


# ---------------------------------------------------------------- landed files

FEEDBACK_FILE = "lead_id STRING, telco STRING, submit_data STRING, duplicate_data STRING, qualify STRING, reason STRING"


def landed_feedback(spark: SparkSession, path: str, period: _dt.date) -> DataFrame:
    """The verdict files of `period` and the two months before it as one table: late verdicts restate earlier ones, so
    each close reads three months.  Every line is kept letter for letter; is_newest tells the period's own file apart."""
    months = [add_months(period, -back) for back in range(3)]
    return read_landed(spark, path, FEEDBACK_FILE, months).withColumn("is_newest", F.col("month") == F.lit(period))


# ---------------------------------------------------------------- feedback audits

def duplicate_statement_rows_df(lead_feedback: DataFrame, period: _dt.date) -> DataFrame:
    """Every feedback row of the month whose id occurs on two or more rows (repeats included)."""
    f = feedback_rows(lead_feedback.filter(F.col("month") == F.lit(period))).filter(F.col("lead_key").isNotNull())
    counts = f.groupBy("lead_key").agg(F.count(F.lit(1)).alias("dup_count")).filter(F.col("dup_count") >= 2)
    return f.join(counts, "lead_key").select(F.col("lead_key").alias("lead_id"), "qualify", "reason", "dup_count")


def duplicate_statement_rows(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """All members of lead-id duplicate groups in one month's feedback."""
    t = Tables(spark, data_dir)
    return duplicate_statement_rows_df(t.lead_feedback, _period(t, period))


def duplicate_people_in_feedback_df(lead_feedback: DataFrame, leads: DataFrame, period: _dt.date) -> DataFrame:
    """Feedback leads of the month sharing a phone or national id with another feedback lead."""
    f = feedback_rows(lead_feedback.filter(F.col("month") == F.lit(period)).distinct())
    l = prepare_leads(leads, ["nid"]).select("lead_id", "phone_number", "nid")
    j = f.join(l, f["lead_key"] == l["lead_id"]).select("lead_id", "phone_number", "nid")
    kinds = j.select(F.lit("phone").alias("kind"), F.col("phone_number").alias("value"), "lead_id").unionByName(
        j.select(F.lit("nid").alias("kind"), F.col("nid").alias("value"), "lead_id")
    ).filter(F.col("value").isNotNull()).distinct()
    sizes = kinds.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") > 1)
    return kinds.join(sizes, ["kind", "value"]).select("kind", "value", "lead_id", "group_size")


def duplicate_people_in_feedback(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Feedback rows whose person (phone or national id) appears under another lead in the same month."""
    t = Tables(spark, data_dir)
    return duplicate_people_in_feedback_df(t.lead_feedback, t.leads, _period(t, period))


def feedback_counts_by_month_df(lead_feedback: DataFrame) -> DataFrame:
    f = feedback_rows(lead_feedback)
    return f.groupBy("month", "telco", "submit_data").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("lead_key").alias("leads"),
        F.count_if(F.col("verdict") == "Y").alias("qualified"),
    )


def feedback_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback row counts by file month, carrier and submit day."""
    return feedback_counts_by_month_df(Tables(spark, data_dir).lead_feedback)


def feedback_month_partials(lead_feedback: DataFrame) -> DataFrame:
    """Per (lead, file month): which verdicts occur, the smallest reason of each, and the
    smallest carrier.  Every field combines associatively (max / min), so partials of
    any split of the rows merge into the partials of the whole."""
    f = feedback_rows(lead_feedback).filter(F.col("lead_key").isNotNull())
    return f.groupBy("lead_key", "month").agg(*_partial_aggs(
        F.col("verdict") == "Y", F.col("verdict") == "N",
        F.when(F.col("verdict") == "Y", F.col("reason")), F.when(F.col("verdict") == "N", F.col("reason")),
        F.when(F.col("verdict").isNull(), F.col("reason")), F.col("telco"), F.lit(1),
    ))


def _partial_aggs(any_true, any_false, reason_true, reason_false, reason_null, telco, rows):
    return [
        F.max(any_true).alias("any_true"), F.max(any_false).alias("any_false"),
        F.min(reason_true).alias("reason_true"), F.min(reason_false).alias("reason_false"),
        F.min(reason_null).alias("reason_null"), F.min(telco).alias("telco"), F.sum(rows).alias("rows"),
    ]


def merge_month_partials(partials: DataFrame) -> DataFrame:
    """Merge partials of the same (lead, month) coming from different batches."""
    return partials.groupBy("lead_key", "month").agg(*_partial_aggs(
        F.col("any_true"), F.col("any_false"), F.col("reason_true"), F.col("reason_false"),
        F.col("reason_null"), F.col("telco"), F.col("rows"),
    ))


def latest_from_partials(per_month: DataFrame) -> DataFrame:
    """Each lead's verdict from its newest month: true wins over false over null, and the
    reason is the smallest non-null reason of the chosen verdict."""
    qualified = F.when(F.col("any_true"), F.lit(True)).when(F.col("any_false"), F.lit(False))
    reason = F.when(F.col("any_true"), F.col("reason_true")).when(F.col("any_false"), F.col("reason_false")).otherwise(
        F.col("reason_null")
    )
    per_month = per_month.select("lead_key", "month", qualified.alias("qualified"), reason.alias("reason"), "telco")
    per_lead = per_month.groupBy("lead_key").agg(
        F.max(F.struct("month", "qualified", "reason", "telco")).alias("_last"),
        F.min("month").alias("first_month"),
        F.count(F.lit(1)).alias("months_seen"),
    )
    return per_lead.select(
        F.col("lead_key").alias("lead_id"), F.col("_last.telco").alias("telco"),
        F.col("_last.qualified").alias("qualified"), F.col("_last.reason").alias("reason"),
        F.col("_last.month").alias("latest_month"), "first_month", "months_seen",
    )


def latest_feedback_per_lead_df(lead_feedback: DataFrame) -> DataFrame:
    """Per lead, the verdict of its newest file.  Two aggregates (lead-month, then lead),
    both combined map-side."""
    return latest_from_partials(feedback_month_partials(lead_feedback))


def latest_feedback_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lead's verdict from its newest feedback file, so late restatements replace earlier ones."""
    return latest_feedback_per_lead_df(Tables(spark, data_dir).lead_feedback)


def feedback_restatements_df(lead_feedback: DataFrame) -> DataFrame:
    """Consecutive file months of a lead whose verdicts differ (null differs from a value).
    The window runs over one row per (lead, month), so its partitions are tiny."""
    f = feedback_rows(lead_feedback).filter(F.col("lead_key").isNotNull())
    per_month = f.groupBy("lead_key", "month").agg(F.max("verdict").alias("verdict"))
    w = Window.partitionBy("lead_key").orderBy("month")
    x = per_month.select(
        "lead_key", "month", "verdict",
        F.lag("month").over(w).alias("from_month"), F.lag("verdict").over(w).alias("old_verdict"),
    )
    return x.filter(F.col("from_month").isNotNull() & ~F.col("verdict").eqNullSafe(F.col("old_verdict"))).select(
        F.col("lead_key").alias("lead_id"), "from_month", F.col("month").alias("to_month"), "old_verdict",
        F.col("verdict").alias("new_verdict"),
    )


def feedback_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads whose verdict changed between consecutive feedback files."""
    return feedback_restatements_df(Tables(spark, data_dir).lead_feedback)


def partner_duplicate_flags_df(lead_feedback: DataFrame, leads: DataFrame) -> DataFrame:
    f = feedback_rows(lead_feedback.distinct()).filter(upper_trim("duplicate_data") == "Y")
    l = prepare_leads(leads, ["channel_v2"]).select(F.col("lead_id").alias("_lid"), "channel_v2")
    j = f.join(l, f["lead_key"] == l["_lid"], "left")
    return j.groupBy("month", F.col("channel_v2").alias("channel")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("lead_key").alias("leads")
    )


def partner_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback rows the lender marks as duplicate data, by our channel and month."""
    t = Tables(spark, data_dir)
    return partner_duplicate_flags_df(t.lead_feedback, t.leads)


# ---------------------------------------------------------------- disbursals

def disbursals_in_window_df(disbursal_statement: DataFrame) -> DataFrame:
    """Disbursal rows inside their sheet's attribution window, with the day count used."""
    days = (
        F.when(F.col("sheet") == "sms", F.bround("no_of_days", 0))
        .when(F.col("sheet") == "noscore", F.col("no_of_days").cast("long").cast("double"))
    )
    limit = F.when(F.col("sheet") == "sms", F.lit(rules.SMS_WINDOW_DAYS)).when(
        F.col("sheet") == "noscore", F.lit(rules.NOSCORE_WINDOW_DAYS)
    )
    d = disbursal_statement.withColumn("days", days.cast("int")).filter(F.col("days") <= limit)
    return d.select(
        "lead_id", "phone_number", "days", money("loan_amount").alias("loan_amount"), "disbursed_date",
        money("fee_non_vat").alias("fee_non_vat"), "sheet", "statement_month",
    )


def disbursals_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every disbursal row that falls inside its sheet's attribution window."""
    return disbursals_in_window_df(Tables(spark, data_dir).disbursal_statement)


# ---------------------------------------------------------------- the monthly ledger

def recon_multichannel_df(leads: DataFrame, lead_feedback: DataFrame, disbursal_statement: DataFrame,
                          period: _dt.date | None) -> DataFrame:
    """Qualified carrier-A verdicts (per-lead fee) and windowed disbursals (statement fee) of
    the month, each with its lead's carrier, sender and score range."""
    fb_src = lead_feedback if period is None else lead_feedback.filter(F.col("month") == F.lit(period))
    ds_src = disbursal_statement if period is None else disbursal_statement.filter(
        F.col("statement_month") == F.lit(period)
    )
    fb = feedback_rows(fb_src.distinct()).filter(
        (F.col("telco") == rules.TELCO_A) & (F.col("verdict") == "Y")
    ).select(
        F.col("month").alias("period"),
        F.lit("lead").alias("source"), "lead_key", F.lit(None).cast(MONEY).alias("loan_amount"),
        F.lit(None).cast(MONEY).alias("statement_fee"), F.lit(None).cast("timestamp").alias("disbursed_at"),
    )
    ds = disbursals_in_window_df(ds_src.distinct()).select(
        F.col("statement_month").alias("period"),
        F.lit("disbursal").alias("source"), canonical_id("lead_id").alias("lead_key"), "loan_amount",
        F.col("fee_non_vat").alias("statement_fee"), F.col("disbursed_date").alias("disbursed_at"),
    )
    rows = fb.unionByName(ds)
    # Leads are cut to the ids on the month's rows before their JSON is parsed.  Verdict files compress well, so over all
    # months Spark takes their ids and rows for much smaller than they are: they are shuffled, not sent to every task.
    ids = rows.select(F.col("lead_key").alias("lead_id")).filter(F.col("lead_id").isNotNull()).distinct()
    l = multi_leads(leads.join(ids.hint("merge"), "lead_id", "left_semi")).hint("merge")
    j = rows.join(l, rows["lead_key"] == l["lead_id"], "left")
    score_range = A.multichannel_score_range(F.col("sender"), F.col("score"), F.col("bound_code"))
    j = j.withColumn("score_range", score_range)
    fee = F.when(F.col("source") == "disbursal", F.col("statement_fee")).otherwise(
        A.multichannel_lead_fee(F.col("sender"), F.col("score_range"))
    ).cast(MONEY)
    return j.select(
        "source", "lead_id", "telco_code", "sender", "score_range", "loan_amount",
        fee.alias("fee"), with_vat(fee, 0).alias("fee_with_vat"),
        "lead_key", utc_day("disbursed_at").alias("disbursed_date"), "period", "phone_number", "nid",
        "channel_v2",
    )


LEDGER_COLUMNS = ["source", "lead_id", "telco_code", "sender", "score_range", "loan_amount", "fee", "fee_with_vat"]


def recon_multichannel(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Monthly ledger of the multi-channel lender (default: the close month)."""
    t = Tables(spark, data_dir)
    p = _period(t, period)
    return recon_multichannel_df(t.leads, t.lead_feedback, t.disbursal_statement, p).select(*LEDGER_COLUMNS)


def multichannel_fee_summary_df(ledger: DataFrame) -> DataFrame:
    g = with_total(ledger, ["score_range"], [
        F.count(F.lit(1)).alias("total_leads"),
        F.count(F.lit(1)).alias("qualified_leads"),
        F.sum("loan_amount").cast(MONEY).alias("loan_amount"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast(MONEY).alias("fee_non_vat"),
    ])
    return g.withColumn("fee_with_vat", with_vat(F.col("fee_non_vat"), 0))


def multichannel_fee_summary(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Leads, amount and fees of the multi-channel ledger per score range, with a total row."""
    return multichannel_fee_summary_df(recon_multichannel(spark, data_dir, period))


def statement_detail_with_footer_df(ledger: DataFrame) -> DataFrame:
    """Disbursal detail lines numbered by (day, lead id), then TOTAL, VAT and TOTAL AFTER VAT."""
    d = ledger.filter(F.col("source") == "disbursal").select("lead_id", "loan_amount", "disbursed_date", "fee")
    d = number_rows(d, ["disbursed_date", "lead_id", "loan_amount", "fee"], "line_no")
    detail = d.select("line_no", F.lit("DETAIL").alias("label"), "lead_id", "loan_amount", "disbursed_date",
                      F.col("fee").alias("price"))
    agg = d.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("fee"), F.lit(0)).cast(MONEY).alias("total"))
    vat = F.bround(F.col("total") * F.lit(rules.VAT_RATE), 0).cast(MONEY)
    foot = agg.select(
        F.explode(
            F.array(
                F.struct((F.col("n") + 1).cast("int").alias("line_no"), F.lit("TOTAL").alias("label"),
                         F.col("total").alias("price")),
                F.struct((F.col("n") + 2).cast("int").alias("line_no"), F.lit("VAT").alias("label"),
                         vat.alias("price")),
                F.struct((F.col("n") + 3).cast("int").alias("line_no"), F.lit("TOTAL AFTER VAT").alias("label"),
                         (F.col("total") + vat).cast(MONEY).alias("price")),
            )
        ).alias("f")
    ).select(
        "f.line_no", "f.label", F.lit(None).cast("bigint").alias("lead_id"),
        F.lit(None).cast(MONEY).alias("loan_amount"), F.lit(None).cast("date").alias("disbursed_date"), "f.price",
    )
    out = detail.unionByName(foot)
    return out.withColumn("price_text", format_money(F.col("price")))


def statement_detail_with_footer(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """The disbursal statement sent to the lender: numbered detail lines and the VAT footer."""
    t = Tables(spark, data_dir)
    p = _period(t, period)
    return statement_detail_with_footer_df(recon_multichannel_df(t.leads, t.lead_feedback, t.disbursal_statement, p))


def carrier_feedback_report_df(leads: DataFrame, lead_feedback: DataFrame, disbursal_statement: DataFrame,
                               period: _dt.date) -> DataFrame:
    """Carrier B's monthly report: verdict, previous verdict, disbursal override, no personal data.  Rows whose lead is
    not in the log are reported too, without the day received and the score range."""
    f = feedback_rows(lead_feedback.filter((F.col("month") == F.lit(period)) & (F.col("telco") == rules.TELCO_B))
                      .distinct())
    ids = f.select(F.col("lead_key").alias("lead_id")).dropna().distinct()
    known = leads.join(ids, "lead_id", "left_semi")
    l = known.select(F.col("lead_id").alias("_lk"), utc_day("sent_at").alias("sent_day"))
    ranges = sender_score_range_df(known).select(F.col("lead_id").alias("_rk"), "score_range")
    j = f.join(l, f["lead_key"] == l["_lk"], "left").join(ranges, f["lead_key"] == ranges["_rk"], "left")
    prev_rows = feedback_rows(lead_feedback.filter(F.col("month") < F.lit(period))).filter(F.col("lead_key").isNotNull())
    prev = (
        prev_rows.groupBy("lead_key", "month").agg(F.max("verdict").alias("v"))
        .groupBy("lead_key").agg(F.max(F.struct("month", "v")).alias("_p"))
        .select(F.col("lead_key").alias("_pk"), F.col("_p.v").alias("old_qualified"))
    )
    disb = (
        disbursal_statement.filter(F.col("statement_month") == F.lit(period))
        .select(canonical_id("lead_id").alias("_dk"), money("loan_amount").alias("loan_amount"), "disbursed_date")
        .filter(F.col("_dk").isNotNull())
        .groupBy("_dk").agg(F.max(F.struct("disbursed_date", "loan_amount")).alias("_d"))
    )
    j = j.join(prev, j["lead_key"] == prev["_pk"], "left").join(disb, j["lead_key"] == disb["_dk"], "left")
    disbursed = F.col("_dk").isNotNull()
    return j.select(
        F.last_day(F.lit(period)).alias("report_date"),
        F.col("lead_key").cast("string").alias("phone_number"),
        F.col("sent_day").alias("received_date"),
        "score_range",
        F.when(disbursed, F.lit("Y")).otherwise(upper_trim("qualify")).alias("qualified"),
        "old_qualified", "reason",
        F.when(disbursed, F.lit("disbursed")).alias("change_reason"),
        F.col("lead_key").alias("lead_id"),
        F.col("_d.loan_amount").alias("loan_amount"),
        utc_day("_d.disbursed_date").alias("disbursed_date"),
    )


def carrier_feedback_report(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    """Monthly report to carrier B on its leads, dated at month end."""
    t = Tables(spark, data_dir)
    return carrier_feedback_report_df(t.leads, t.lead_feedback, t.disbursal_statement, _period(t, period))


def restated_verdict_corrections_df(leads: DataFrame, lead_feedback: DataFrame, disbursal_statement: DataFrame) -> DataFrame:
    """What was billed for each lead over all months against what it owes by its newest verdict.

    Billed rows and the months that name the lead are stacked and reduced to a row per lead and month, then to one per
    lead; both steps combine before the shuffle and neither depends on the order of files."""
    ledger = recon_multichannel_df(leads, lead_feedback, disbursal_statement.limit(0), None)
    billed = ledger.select("lead_key", F.col("period").alias("month"), "fee")
    named = feedback_rows(lead_feedback).select("lead_key", "month", F.lit(None).cast(MONEY).alias("fee"))
    by_month = billed.unionByName(named).filter(F.col("lead_key").isNotNull()).groupBy("lead_key", "month").agg(
        F.sum("fee").alias("billed"), F.max("fee").alias("once"))
    by_lead = by_month.groupBy(F.col("lead_key").alias("lead_id")).agg(
        F.max(F.struct("month", "once")).alias("_newest"), F.count("billed").alias("months_billed"),
        F.coalesce(F.sum("billed"), F.lit(0)).cast(MONEY).alias("billed_fee"))
    due = F.coalesce("_newest.once", F.lit(0)).cast(MONEY)
    return by_lead.select(
        "lead_id", F.col("_newest.month").alias("latest_month"), "months_billed", "billed_fee", due.alias("due_fee"),
        (due - F.col("billed_fee")).cast(MONEY).alias("correction")).filter(F.col("correction") != 0)


def restated_verdict_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee to credit back for leads that were billed more than once or whose verdict was withdrawn later."""
    t = Tables(spark, data_dir)
    return restated_verdict_corrections_df(t.leads, t.lead_feedback, t.disbursal_statement)


# ---------------------------------------------------------------- unknown ids

def unknown_statement_leads_df(leads: DataFrame, loan_disbursals: DataFrame, lead_feedback: DataFrame,
                               disbursal_statement: DataFrame) -> DataFrame:
    """Partner rows citing an id our log does not hold for that partner (or no id at all)."""
    parts = [
        loan_disbursals.distinct().select(F.lit("loan_disbursals").alias("source"), F.lit(rules.PCT_LENDER).alias("bank"),
                                          F.col("lead_id").alias("raw_id"), F.col("statement_month").alias("month")),
        lead_feedback.distinct().select(F.lit("lead_feedback").alias("source"), F.lit(rules.MULTI_LENDER).alias("bank"),
                                        F.col("lead_id").alias("raw_id"), "month"),
        disbursal_statement.distinct().select(F.lit("disbursal_statement").alias("source"),
                                              F.lit(rules.MULTI_LENDER).alias("bank"),
                                              F.col("lead_id").alias("raw_id"), F.col("statement_month").alias("month")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("lead_id", canonical_id("raw_id"))
    known = leads.select(F.col("lead_id").alias("_lid"), F.col("bank_code").alias("_bank"))
    cond = (rows["lead_id"] == known["_lid"]) & (rows["bank"] == known["_bank"])
    return rows.join(known, cond, "left_anti").select("source", "raw_id", "lead_id", "month")


def unknown_statement_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement and feedback rows whose lead id is missing or unknown for that partner."""
    t = Tables(spark, data_dir)
    return unknown_statement_leads_df(t.leads, t.loan_disbursals, t.lead_feedback, t.disbursal_statement)
