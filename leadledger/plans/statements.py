"""The monthly statement that goes to each partner: its detail lines, then TOTAL, VAT and TOTAL AFTER VAT."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions.core import MONEY
from ..functions.words import format_money
from ..operators.sequence import number_rows
from ..sources.sinks import replace_period
from ..sources.storage import materialize, work_dir
from ..sources.tables import Tables
from . import cards, multichannel, percentage, tiered
from .periods import resolve

PARTNERS = (rules.PCT_LENDER, rules.MULTI_LENDER, rules.TIER_BANK, rules.CARD_BANK)


def statement_lines(t: Tables, period: _dt.date) -> DataFrame:
    """(partner, item, price) of everything billed for the month, with or without a lead; prices are before VAT."""
    def lines(ledger: DataFrame, partner: str, item: Column | str, price: str) -> DataFrame:
        column = F.col(item) if isinstance(item, str) else item
        return ledger.select(F.lit(partner).alias("partner"), column.cast("string").alias("item"), F.col(price).cast(MONEY).alias("price"))

    return (
        lines(percentage.recon_percentage_loans_df(t.leads, t.loan_disbursals, period), rules.PCT_LENDER, "contract_no", "commission")
        .unionByName(lines(multichannel.recon_multichannel_df(t.leads, t.lead_feedback, t.disbursal_statement, period),
                           rules.MULTI_LENDER, "lead_key", "fee"))
        .unionByName(lines(tiered.recon_tiered_products_df(t.leads, t.product_statement, period), rules.TIER_BANK, "contract_no", "net_fee"))
        .unionByName(lines(cards.recon_card_activation_df(t.applications, t.cards, t.offers, t.leads, period), rules.CARD_BANK, "card_no", "fee"))
        .unionByName(lines(cards.recon_dropoff_df(t.applications, t.cards, t.pushes, period), rules.CARD_BANK, "card_no", "fee"))
        .unionByName(lines(cards.recon_card_issuance_df(t.applications, t.cards, t.leads, period), rules.CARD_BANK, "card_no", "commission"))
    )


def statement_footers(lines: DataFrame) -> DataFrame:
    """The three closing lines of every partner, also of one without lines."""
    sums = lines.groupBy("partner").agg(F.count("*").alias("n"), F.sum("price").alias("sum"))
    partners = lines.sparkSession.createDataFrame([(p,) for p in PARTNERS], "partner string")
    totals = partners.join(sums, "partner", "left").select(
        "partner", F.coalesce("n", F.lit(0)).alias("detail_lines"), F.coalesce("sum", F.lit(0)).cast(MONEY).alias("total"))
    vat = F.bround(F.col("total") * F.lit(rules.VAT_RATE), 0).cast(MONEY)
    closing = (("TOTAL", F.col("total")), ("VAT", vat), ("TOTAL AFTER VAT", F.col("total") + vat))
    rows = totals.select("partner", "detail_lines", F.inline(F.array(*[
        F.struct(F.lit(k).alias("line_no"), F.lit(label).alias("label"), price.cast(MONEY).alias("price"))
        for k, (label, price) in enumerate(closing, start=1)])))
    return rows.select("partner", "line_no", "label", "detail_lines", "price", format_money("price").alias("price_text"))


def write_statements(lines: DataFrame, footers: DataFrame, path: str, period: _dt.date) -> None:
    """Write each partner's statement as one table by month: (partner, line_no, label, item, price), numbered from 1 with
    the footer after the details."""
    numbered = number_rows(lines, ["partner", "item", "price"], "n")
    first = numbered.groupBy("partner").agg(F.min("n").alias("first"))
    details = numbered.join(first, "partner").select(
        "partner", (F.col("n") - F.col("first") + 1).cast("long").alias("line_no"), F.lit("DETAIL").alias("label"), "item", "price")
    closing = footers.select("partner", (F.col("detail_lines") + F.col("line_no")).alias("line_no"), "label", F.lit(None).cast("string").alias("item"), "price")
    replace_period(details.unionByName(closing), path, period)


def partner_statement_footer_by_partner(spark: SparkSession, data_dir: str, period=None, path: str | None = None) -> DataFrame:
    """Write every partner's statement for a month (default: the close month) and return the lines that close them."""
    t = Tables(spark, data_dir)
    p = resolve(t, period)
    lines = materialize(statement_lines(t, p))
    footers = statement_footers(lines)
    write_statements(lines, footers, path or work_dir(spark, "partner_statements"), p)
    return footers
