"""Marketing source of disbursed loans, on made-up registrations."""

from leadledger import rules
from leadledger.plans.audits import attribute_lead_source_df


def test_source_comes_from_the_latest_registration(spark):
    leads = spark.createDataFrame([(i, rules.PCT_LENDER) for i in range(1, 8)], "lead_id long, bank_code string")
    loans = spark.createDataFrame([(f"C{i}", "2023-05-01", str(i)) for i in range(1, 9)], "contract_no string, statement_month string, lead_id string")
    signed = [(1, 1, 1, "portal_a", 1), (2, 2, 1, "site_own", 1), (3, 3, 2, "Android_App", 1), (4, 4, 3, "android_app", 1),
              (5, 5, 1, "site_own", 1), (6, 5, 4, "site_own", 2), (7, 6, None, None, 1)]
    registrations = spark.createDataFrame(signed, "registration_id long, lead_id long, otp_id long, source string, at long").selectExpr(
        "registration_id", "lead_id", "otp_id", "source", "timestamp_seconds(at) created_at")
    otps = spark.createDataFrame([(1, "dir_social", None), (2, " My_social", None), (3, "search_ad_loan", "message_push"),
                                  (4, "search_ad_loan", "message_push_2")], "otp_id long, utm_source string, utm_campaign string")
    found = attribute_lead_source_df(leads, loans, registrations, otps).collect()
    assert {row.contract_no: row.lead_source for row in found} == {
        "C1": "Portal A", "C2": "dir_social", "C3": "Social", "C4": "Android App", "C5": "Search Ads", "C6": "Others", "C7": None, "C8": None}
