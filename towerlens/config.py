"""Constants of the vacancy rules.

These values decide which rows count as eligible, open, pending or near, so every
operator takes them as keyword arguments that default to the values below.
"""

from __future__ import annotations

import datetime as dt

# Text the upstream exports use for "no value"; a cell holding exactly one of these
# is treated as null.
NULL_TOKENS: tuple[str, ...] = ("", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")

# The export that is used when the requested run date has no export of its own.
DEFAULT_EXPORT_DATE = dt.date(2024, 9, 13)
# The earlier site and lease export, the "previous" side of the change reports.
PREVIOUS_EXPORT_DATE = dt.date(2024, 8, 14)

# A lease or site counts as recent when its date lies after this many calendar months
# before the run date.
LOOKBACK_MONTHS = 18

# Vacancy date of a never-leased site with neither a start date nor a notice date.
DEFAULT_VACANCY_DATE = dt.date(2014, 1, 1)

# Construction status of a finished tower.
BUILT_STATUS = "Built"
# Marketing flag of a site shown on the web listing.
WEB_LISTED = "Yes"
# Lease activity flags.
ACTIVE_FLAG = "Yes"
INACTIVE_FLAG = "No"

# Vacancy status labels.
STATUS_AFTER_LEASE = "Naked"
STATUS_NEVER_LEASED = "Always Naked"

# Change labels of the vacancy diff.
CHANGE_NEW = "New naked site"
CHANGE_GONE = "No longer naked"

# Deal statuses that close a deal.
CLOSED_DEAL_STATUSES: tuple[str, ...] = ("Fully Executed", "Dead Deal")

# Carrier flags of the deal summary: output column -> reporting_relationship values.
CARRIER_DEAL_FLAGS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("att_in_progress_deal", ("AT&T",)),
    ("dish_in_progress_deal", ("Dish",)),
    ("tmobile_in_progress_deal", ("T-Mobile", "Sprint")),
    ("verizon_in_progress_deal", ("Verizon Wireless",)),
    ("other_in_progress_deal", ("Other",)),
)

# Need labels that mark carrier demand; matched as case-sensitive substrings.
NEED_PHRASES: tuple[str, ...] = ("High Need", "New Coverage")
# The three carriers' need columns, in the order they are counted.
NEED_COLUMNS: tuple[str, ...] = ("att_overall_need", "vzw_overall_need", "tmo_overall_need")

# Nearby-tower search: radius in miles and the earth radius used by the haversine formula.
SEARCH_RADIUS_MILES = 0.5
EARTH_RADIUS_MILES = 3958.7613

# Owner groups reported in the nearby-tower columns: owner group -> output column.
NEARBY_OWNER_COLUMNS: tuple[tuple[str, str], ...] = (
    ("ATT", "att_hrr_under_half_mile"),
    ("T-Mobile", "tmobile_hrr_under_half_mile"),
    ("Verizon", "verizon_hrr_under_half_mile"),
)

# Financial report downloads are named data.xlsx (version 0) and data (N).xlsx.
FINANCIAL_FILE_PATTERN = r"^data( \(([0-9]+)\))?\.xlsx$"

# Financial columns carried into the report, in report order.
FINANCIAL_MEASURES: tuple[str, ...] = (
    "site_monthly_percentage_rev_share",
    "gross_monthly_rent",
    "monthly_fixed_rev_share",
    "net_monthly_rent",
    "monthly_cam",
    "net_monthly_rent_incl_cam",
    "monthly_ground_rent",
    "monitoring_expense",
    "insurance_expense",
    "property_tax_expense",
    "utilities_expense",
    "maintenance_expense",
    "monthly_site_operating_expenses",
    "monthly_site_tcf",
    "monthly_site_tcf_incl_cam",
)

# Those of them that are shares, not amounts of money.
SHARE_MEASURES: tuple[str, ...] = ("site_monthly_percentage_rev_share",)

# Carrier demand columns carried into the report.
DEMAND_COLUMNS: tuple[str, ...] = (
    "att_tlup",
    "att_overall_need",
    "tmo_tlup",
    "tmo_overall_need",
    "vzw_tlup",
    "vzw_overall_need",
)

# Site columns removed before the vacancy list is reported: contact and working columns.
REPORT_DROPPED_COLUMNS: tuple[str, ...] = (
    "site_name",
    "vacancy_days",
    "address_line_2",
    "ground_elevation_ft",
    "fcc_registration_number",
    "market_name",
    "legal_description",
)

# Date patterns of the report and of file and folder names.
REPORT_DATE_PATTERN = "MM/dd/yyyy"
