"""Business rule constants.

Rules are data: every threshold, price and label used by pricing and audits
lives here, so a rule change is a one-line edit and tests can read the same
values the jobs use.  Money is VND; bounds are inclusive unless stated.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

VAT_RATE = Decimal("0.1")

# Partner codes as they appear in leads.bank_code.
PCT_LENDER = "pct_lender"
MULTI_LENDER = "multi_lender"
TIER_BANK = "tier_bank"
TIER_BANK_HO = "tier_bank_ho"
CARD_BANK = "card_bank"
TIER_BANKS = (TIER_BANK, TIER_BANK_HO)

# Carriers.
TELCO_A, TELCO_B, TELCO_C = "telco_a", "telco_b", "telco_c"
CARRIERS = (TELCO_A, TELCO_B, TELCO_C)

# Percentage-fee lender: score bands as (label, low, high); None = open end.
PERCENTAGE_BANDS = (
    ("NO-SCORE", None, -1),
    ("re-check", 0, 549),
    ("VT60", 550, 585),
    ("VT47", 586, 625),
    ("VT37", 626, None),
)
# Statement product name -> band it bills; anything else bills NO-SCORE.
PRODUCT_BANDS = {"PL LG TS 37": "VT37", "PL LG TS 47": "VT47", "PL LG TS 60": "VT60"}
# Headings of the lender's statement files, without accents, and the columns they fill.
STATEMENT_HEADINGS = {
    "lead_id": "lead_id", "ngay_gui_data": "sent_date", "dia_chi": "address", "doanhso": "loan_amount",
    "hoahong": "commission", "ma_san_pham": "product_name", "ngay_gn": "disbursed_date", "so_hop_dong": "contract_no",
}
PERCENTAGE_RATE = Decimal("0.05")
PERCENTAGE_RATE_NO_SCORE = Decimal("0.012")

# Multi-channel lender.
WEB_SENDERS = ("web_a", "web_b")
# Web senders are banded by score: (label, low, high).
WEB_SCORE_RANGES = (("[581-600]", 581, 599), ("[600-629]", 600, 629), ("[630+]", 630, None))
# Carrier A SMS leads are banded by score.
CARRIER_A_SCORE_RANGES = (("[601-630]", 601, 630), ("[631-649]", 631, 649), ("[650+]", 650, None))
# Non-web leads are banded by bound code.
BOUND_CODE_SCORE_RANGES = {"MULTI01": "[600-629]", "MULTI02": "[630+]"}
# Per-lead fee of qualified verdicts, by score range.
WEB_LEAD_FEES = {"[581-600]": Decimal(140000), "[600-629]": Decimal(168000), "[630+]": Decimal(168000)}
SMS_LEAD_FEES = {"[600-629]": Decimal(184000), "[630+]": Decimal(280000)}
# Share of the disbursed amount that each carrier's leads are invoiced at.
DISBURSAL_RATES = {TELCO_B: Decimal("0.055"), TELCO_C: Decimal("0.035")}
# Risk group by the last two characters of the bound code.
RISK_GROUPS = {"00": "No Score", "01": "Medium", "02": "High score", "03": "Low"}
# Attribution windows of the disbursal sheets, in days.
SMS_WINDOW_DAYS = 90       # rounded half-even
NOSCORE_WINDOW_DAYS = 60   # truncated

# Tiered bank.
HQ_BOUND_CODES = ("CC GOLD", "CC STD", "CC PLUS")
HQ_BOUND_PREFIX = "HQ "
# Scoring model versions by lead creation day: (version, first day, last day).
MODEL_VERSIONS = (
    ("V2", None, _dt.date(2020, 1, 9)),
    ("V3", _dt.date(2020, 1, 10), _dt.date(2022, 5, 11)),
    ("V4", _dt.date(2022, 5, 12), None),
)
# Valid score range of each billed band per model version: (version, band, low, high).
VALID_BAND_SCORES = (
    ("V2", "B03", 575, 609), ("V2", "B04", 610, 644), ("V2", "B05", 645, None), ("V2", "CC", 613, None),
    ("V3", "B03", 521, 579), ("V3", "B04", 580, 650), ("V3", "B05", 650, None), ("V3", "CC", 630, None),
    ("V4", "B03", 575, 614), ("V4", "B04", 615, 684), ("V4", "B05", 685, None), ("V4", "CC", 626, None),
)
# Tiered gross fee (VAT included): (band, amount cap, fee up to the cap, fee above it).
TIERED_LOAN_FEES = (
    ("B03", None, Decimal(1000000), Decimal(1000000)),
    ("B04", Decimal(43000000), Decimal(1400000), Decimal(1600000)),
    ("B05", Decimal(65000000), Decimal(1800000), Decimal(2000000)),
)
CARD_GROSS_FEE = Decimal(495000)
UNMATCHED_RATE_LIMIT = Decimal("0.05")

# Card partner.
ACTIVATION_FEES = {TELCO_A: Decimal(300000), TELCO_B: Decimal(450000), TELCO_C: Decimal(450000)}
ISSUANCE_FEE = Decimal(900000)
DROPOFF_FEE = Decimal(240000)
CARD_OFFER_CODE = "CARD_OFFER"
CARD_NO_OFFER_CODE = "CARD_NO_OFFER"
DROPOFF_PUSH_START = _dt.datetime(2022, 10, 1, tzinfo=_dt.timezone.utc)
# Applicant exclusion rules.
MIN_AGE, MAX_AGE = 21, 64

# Phones carried by more leads than this are placeholders, kept out of matching.
PLACEHOLDER_PHONE_LEADS = 1000

# Old 11-digit mobile prefixes and the 3-digit prefixes that replaced them.
OLD_PHONE_PREFIXES = {
    "0120": "090", "0121": "093", "0122": "091", "0123": "094", "0124": "086",
    "0125": "096", "0126": "097", "0127": "098", "0128": "032", "0129": "033",
    "0130": "070", "0131": "079", "0132": "081", "0133": "088",
}
