"""Small hand-built exports written as Parquet, for end-to-end edge-case tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

E = dt.date(2024, 9, 13)
P = dt.date(2024, 8, 14)

SITE_SCHEMA = (
    "site_no string, export_date date, site_name string, status_of_progress string, site_cluster_name string, "
    "display_on_web string, date_start timestamp_ntz, othvr_date timestamp_ntz, latitude double, longitude double, "
    "state_province string, structure_type string, structure_height_ft double, ground_elevation_ft double, "
    "fcc_registration_number string, address_line_2 string, market_name string, legal_description string"
)
LEASE_SCHEMA = (
    "lease_no bigint, export_date date, site_no string, tenant_name string, lease_type string, is_active string, "
    "commencement_date timestamp_ntz, termination_date timestamp_ntz, monthly_rent decimal(18,2)"
)
DEAL_SCHEMA = (
    "deal_id bigint, site_number string, deal_status string, reporting_relationship string, project_type string, "
    "created_at timestamp_ntz, modified_at timestamp_ntz, ingested_at timestamp_ntz, comments string"
)
DEMAND_SCHEMA = (
    "site_no string, market string, att_tlup double, att_overall_need string, tmo_tlup double, tmo_overall_need string, "
    "vzw_tlup double, vzw_overall_need string, list_name string"
)
DECOM_SCHEMA = (
    "project_id bigint, site_number string, project_name string, created_date string, project_status string, "
    "legacy_decom_status string, property_restored_date timestamp_ntz"
)
MEASURES = (
    "gross_monthly_rent monthly_fixed_rev_share net_monthly_rent monthly_cam net_monthly_rent_incl_cam "
    "monthly_ground_rent monitoring_expense insurance_expense property_tax_expense utilities_expense "
    "maintenance_expense monthly_site_operating_expenses monthly_site_tcf monthly_site_tcf_incl_cam"
).split()
FIN_SCHEMA = (
    "source_file string, tower_number string, tcf_status string, site_monthly_percentage_rev_share double, "
    + ", ".join(f"{m} decimal(18,2)" for m in MEASURES)
)
TOWER_SCHEMA = "tower_id bigint, site_name string, site_owner string, latitude double, longitude double"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def site(site_no: str, **kw) -> tuple:
    """A built, marketable site that is its own cluster, started 2015-01-01, in export E."""
    row = dict(
        site_no=site_no,
        export_date=E,
        site_name=f"Tower {site_no}",
        status_of_progress="Built",
        site_cluster_name=site_no,
        display_on_web="Yes",
        date_start=ts("2015-01-01"),
        othvr_date=None,
        latitude=40.0,
        longitude=-90.0,
        state_province="ON",
        structure_type="Monopole",
        structure_height_ft=100.0,
        ground_elevation_ft=10.0,
        fcc_registration_number="0012345",
        address_line_2=None,
        market_name="Québec Nord",
        legal_description="made-up parcel text",
    )
    row.update(kw)
    return tuple(row.values())


def lease(lease_no: int, site_no: str, **kw) -> tuple:
    row = dict(
        lease_no=lease_no,
        export_date=E,
        site_no=site_no,
        tenant_name="Carrier",
        lease_type="Colocation",
        is_active="No",
        commencement_date=ts("2010-01-01"),
        termination_date=ts("2018-01-01"),
        monthly_rent=Decimal("1000.00"),
    )
    row.update(kw)
    return tuple(row.values())


def deal(deal_id: int, site_number: str, **kw) -> tuple:
    row = dict(
        deal_id=deal_id,
        site_number=site_number,
        deal_status="In Review",
        reporting_relationship="AT&T",
        project_type="Colocation",
        created_at=ts("2024-01-01"),
        modified_at=ts("2024-02-01"),
        ingested_at=ts("2024-02-01"),
        comments=None,
    )
    row.update(kw)
    return tuple(row.values())


def demand(site_no: str, att=None, tmo=None, vzw=None) -> tuple:
    return (site_no, "Montréal", 0.5, att, 0.4, tmo, 0.3, vzw, "list")


def decom(project_id: int, site_number: str, created_date, **kw) -> tuple:
    row = dict(
        project_id=project_id,
        site_number=site_number,
        project_name=f"Decom {project_id}",
        created_date=created_date,
        project_status="Open",
        legacy_decom_status=f"status {project_id}",
        property_restored_date=None,
    )
    row.update(kw)
    return tuple(row.values())


def financial(source_file: str, tower_number: str, opex: str = "100.00") -> tuple:
    values = [Decimal(opex)] * len(MEASURES)
    return (source_file, tower_number, "Active", 0.1, *values)


def tower(tower_id: int, owner, lat: float, lon: float, name: str | None = None) -> tuple:
    return (tower_id, name or f"HRR {tower_id}", owner, lat, lon)


def write_exports(spark: SparkSession, sites=(), leases=(), deals=(), demand_rows=(), decom_rows=(), financials=(), towers=()) -> str:
    """Write the seven tables, each one Parquet file in list order; returns the folder."""
    folder = tempfile.mkdtemp(prefix="towerlens-edge-")
    for name, schema, rows in (
        ("tower_sites", SITE_SCHEMA, sites),
        ("tenant_leases", LEASE_SCHEMA, leases),
        ("leasing_deals", DEAL_SCHEMA, deals),
        ("carrier_demand", DEMAND_SCHEMA, demand_rows),
        ("decom_projects", DECOM_SCHEMA, decom_rows),
        ("site_financials", FIN_SCHEMA, financials),
        ("hrr_towers", TOWER_SCHEMA, towers),
    ):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
