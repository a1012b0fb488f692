"""Audits of the raw exports, ranks and partitioned writes, on rows written by hand."""

from __future__ import annotations

import datetime as dt
import random

from tests.tables import E, P, deal, decom, demand, financial, lease, site, write_exports
from towerlens import jobs
from towerlens.operators.scan import rank_in_group
from towerlens.sources import ingest


def test_validate_exports_counts_every_check(spark):
    folder = write_exports(
        spark,
        sites=[
            site("A"),
            site("A"),
            site("A", export_date=P),
            site("B", status_of_progress=" built", display_on_web="YES"),
            site("C", latitude=None),
            site("D", latitude=0.0, longitude=0.0, export_date=P),
            site(None),
            site(None),
        ],
        leases=[
            lease(1, "A", is_active="yes"),
            lease(2, "A", is_active=None),
            lease(3, "D"),  # listed in the other export only
            lease(4, "D", export_date=P),
            lease(5, None),
            lease(6, "A", export_date=None),
        ],
        deals=[deal(1, "A"), deal(2, "a"), deal(3, "a"), deal(4, None)],
        demand_rows=[demand("D")],
        decom_rows=[decom(1, "Z", None)],
    )
    found = {(r.table_name, r.check_name): r.bad_rows for r in jobs.validate_exports_job(spark, folder).collect()}
    assert found == {
        ("tower_sites", "duplicate_site_rows"): 4,
        ("tower_sites", "near_built_status"): 1,
        ("tower_sites", "near_yes_web_flag"): 1,
        ("tower_sites", "missing_coordinates"): 2,
        ("tenant_leases", "nonstandard_active_flag"): 2,
        ("tenant_leases", "unknown_site"): 3,
        ("leasing_deals", "unknown_site"): 3,
        ("carrier_demand", "unknown_site"): 0,
        ("decom_projects", "unknown_site"): 1,
        ("site_financials", "unknown_site"): 0,
    }


def test_orphan_references_tell_untidy_keys_from_unknown_ones(spark):
    folder = write_exports(
        spark,
        sites=[site("A"), site("B", export_date=P)],
        leases=[lease(1, "A"), lease(2, "b "), lease(3, "b ")],
        deals=[deal(1, "Q"), deal(2, None), deal(3, "B")],
        financials=[financial("costs.xlsx", "b ")],
    )
    found = {(r.table_name, r.key_value, r.rows, r.tidy_match) for r in jobs.orphan_reference_audit_job(spark, folder).collect()}
    assert found == {("tenant_leases", "b ", 2, True), ("leasing_deals", "Q", 1, False), ("site_financials", "b ", 1, True)}


def test_duplicate_sites_count_distinct_rows(spark):
    folder = write_exports(spark, sites=[site("A"), site("A"), site("A", site_name="Other"), site("B"), site("B", export_date=P)])
    assert [tuple(r) for r in jobs.duplicate_site_audit_job(spark, folder).collect()] == [(E, "A", 3, 2)]


def test_audits_read_each_table_once(spark, odd_dir):
    plan = jobs.validate_exports_job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 6


def test_ranks_within_groups_match_a_plain_count(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["ON", "QC", None]), rng.choice([None, *range(12)])) for i in range(300)]
    found = rank_in_group(spark.createDataFrame(rows, "id int, state string, cost int"), "state", "cost", "place", ranges=7).collect()

    def worth(cost):
        return -1 if cost is None else cost

    assert {r.id: r.place for r in found} == {i: 1 + sum(s == state and worth(c) > worth(cost) for _, s, c in rows) for i, state, cost in rows}


def test_ingest_writes_few_files_for_each_export(spark, tmp_path):
    dates = [dt.date(2024, 1, day) for day in range(1, 6)]
    folder = write_exports(spark, sites=[site(f"S{i}", export_date=dates[i % 5]) for i in range(200)])
    out = tmp_path / "sites"
    assert ingest.ingest_sites(spark, folder, str(out)).count() == 200
    assert len(list(out.glob("export_date=*/*.parquet"))) == 5
