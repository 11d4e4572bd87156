"""Typed scans of the business tables.

Each table is read with a declared schema, so a drifting file fails or nulls
at the boundary instead of silently changing types downstream.  Scans are
lazy: Catalyst prunes columns and pushes the jobs' filters into Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "leads": (
        "lead_id BIGINT, telco_lead_id BIGINT, phone_number STRING, bank_code STRING, bound_code STRING, "
        "score INT, score_range STRING, telco_code STRING, created_at TIMESTAMP, sent_at TIMESTAMP, "
        "was_sent BOOLEAN, send_info STRING, unique_token STRING, other STRING, pre_scoring_data STRING"
    ),
    "loan_disbursals": (
        "lead_id STRING, sent_date STRING, address STRING, loan_amount DOUBLE, commission DOUBLE, "
        "product_name STRING, disbursed_date STRING, contract_no STRING, statement_month DATE"
    ),
    "lead_feedback": (
        "lead_id STRING, telco STRING, submit_data STRING, duplicate_data STRING, qualify STRING, "
        "reason STRING, month DATE"
    ),
    "disbursal_statement": (
        "lead_id STRING, phone_number STRING, no_of_days DOUBLE, loan_amount DOUBLE, disbursed_date TIMESTAMP, "
        "fee_non_vat DOUBLE, fee_vat DOUBLE, sheet STRING, statement_month DATE"
    ),
    "product_statement": (
        "contract_no STRING, product_type STRING, product_detail STRING, phone_number STRING, "
        "customer_name STRING, national_id STRING, score_band STRING, disbursed_date DATE, loan_amount DOUBLE, "
        "card_limit DOUBLE, introducer_fee DOUBLE, statement_month DATE"
    ),
    "applications": (
        "application_id BIGINT, lead_unique_token STRING, lead_phone_number STRING, lead_product_code STRING, "
        "lead_telco_code STRING, lead_created_at TIMESTAMP, mkt_channel STRING, mkt_channel_group STRING, "
        "utm_campaign STRING, age INT, career STRING, salary_payment_type STRING, current_job STRING, "
        "current_province STRING, current_district STRING, verdict_group STRING, uw_approved_date DATE"
    ),
    "cards": (
        "card_no STRING, lead_unique_token STRING, cif STRING, card_category STRING, issued_at TIMESTAMP, "
        "active_at TIMESTAMP"
    ),
    "offers": "offer_id BIGINT, application_id BIGINT, result STRING, created_at TIMESTAMP",
    "gateway_requests": (
        "id BIGINT, created_at TIMESTAMP, client_code STRING, request_type STRING, downstream_param STRING"
    ),
    "pushes": "application_id BIGINT, created_at TIMESTAMP, type STRING, status STRING, transaction_id STRING",
    "esignatures": (
        "application_id BIGINT, lead_unique_token STRING, lead_phone_number STRING, lead_client_code STRING, "
        "status STRING, signed_at TIMESTAMP, state_info STRING"
    ),
    "vendor_signatures": "phone_number STRING, last_time_signing TIMESTAMP, month DATE",
    "registrations": "registration_id BIGINT, lead_id BIGINT, otp_id BIGINT, source STRING, created_at TIMESTAMP",
    "otps": "otp_id BIGINT, utm_source STRING, utm_campaign STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table under a data folder: `<dir>/<name>.parquet` (file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one business table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: `Tables(spark, d).leads`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
