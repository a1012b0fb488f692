"""Hand-written edge cases of the vacancy rules, run end to end through the jobs.

Run date 2024-09-13, so the lookback cutoff is 2023-03-13 00:00.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.duck import rows_of

from tests.tables import E, P, deal, decom, demand, financial, lease, site, tower, ts, write_exports
from towerlens import jobs
from towerlens.config import EARTH_RADIUS_MILES


def by_site(df):
    return {r["site_no"]: r for r in df.collect()}


def vacant_keys(spark, folder):
    return sorted(r["site_no"] for r in jobs.vacant_sites_job(spark, folder).collect())


def test_base_site_is_always_vacant(spark):
    folder = write_exports(spark, sites=[site("A")])
    row = by_site(jobs.add_vacancy_time_job(spark, folder))["A"]
    assert (row.vacancy_status, row.vacancy_days, row.vacancy_months, row.vacancy_years) == ("Always Naked", 3543, 118, 9)
    assert row.vacancy_date == dt.date(2015, 1, 1) and row.tenant_termination_date is None


def test_status_cluster_and_marketing_rules(spark):
    folder = write_exports(
        spark,
        sites=[
            site("NULLSTATUS", status_of_progress=None),
            site("TOKEN", status_of_progress="N/A"),
            site("BUILDING", status_of_progress="In Construction"),
            site("LOWER", status_of_progress="built"),
            site("SPACE", status_of_progress="Built "),
            site("OTHERCLUSTER", site_cluster_name="NULLSTATUS"),
            site("NOCLUSTER", site_cluster_name=None),
            site("NOFLAG", display_on_web=None),
            site("UPPERFLAG", display_on_web="YES"),
        ],
    )
    assert vacant_keys(spark, folder) == ["NULLSTATUS", "TOKEN"]


def test_one_unmarketable_copy_excludes_every_copy(spark):
    folder = write_exports(spark, sites=[site("DUP"), site("DUP", display_on_web="No"), site("OK")])
    assert vacant_keys(spark, folder) == ["OK"]


def test_cutoff_is_strictly_after_midnight(spark):
    folder = write_exports(
        spark,
        sites=[site("MIDNIGHT", othvr_date=ts("2023-03-13 00:00:00")), site("MORNING", othvr_date=ts("2023-03-13 09:00:00"))],
    )
    assert vacant_keys(spark, folder) == ["MIDNIGHT"]


def test_recent_site_is_excluded_only_with_a_lease(spark):
    folder = write_exports(
        spark,
        sites=[site("NEW", date_start=ts("2024-01-01")), site("NEWLEASED", date_start=ts("2024-01-01"))],
        leases=[lease(1, "NEWLEASED")],
    )
    assert vacant_keys(spark, folder) == ["NEW"]


def test_pending_and_open_ended_leases(spark):
    folder = write_exports(
        spark,
        sites=[site("PENDING"), site("OLDOPEN")],
        leases=[
            lease(1, "PENDING", commencement_date=ts("2024-01-01"), termination_date=None),
            lease(2, "OLDOPEN", commencement_date=ts("2019-01-01"), termination_date=None),
        ],
    )
    assert vacant_keys(spark, folder) == ["OLDOPEN"]
    assert jobs.add_vacancy_time_job(spark, folder).count() == 0


def test_active_lease_excludes_and_odd_flags_do_not(spark):
    folder = write_exports(
        spark,
        sites=[site("ACTIVE"), site("YFLAG")],
        leases=[lease(1, "ACTIVE", is_active="Yes", termination_date=None), lease(2, "YFLAG", is_active="Y")],
    )
    assert vacant_keys(spark, folder) == ["YFLAG"]


def test_lease_pick(spark):
    folder = write_exports(
        spark,
        sites=[site("T")],
        leases=[lease(1, "T", termination_date=ts("2018-01-01")), lease(2, "T", termination_date=ts("2022-06-30 15:00:00"))],
    )
    latest = jobs.add_vacancy_time_job(spark, folder).collect()
    first = jobs.add_vacancy_time_job(spark, folder, lease_pick="first").collect()
    every = jobs.vacancy_time_per_lease_job(spark, folder).collect()
    assert [r.tenant_termination_date for r in latest] == [dt.date(2022, 6, 30)]
    assert latest[0].vacancy_status == "Naked" and latest[0].vacancy_date == dt.date(2022, 6, 30)
    assert [r.tenant_termination_date for r in first] == [dt.date(2018, 1, 1)]
    assert sorted((r.lease_no, r.vacancy_date) for r in every) == [(1, dt.date(2018, 1, 1)), (2, dt.date(2022, 6, 30))]
    attached = jobs.attach_termination_job(spark, folder).collect()
    assert attached[0].tenant_termination_date == ts("2022-06-30 15:00:00")


def test_future_termination_gives_negative_duration_truncated_toward_zero(spark):
    folder = write_exports(spark, sites=[site("F")], leases=[lease(1, "F", termination_date=ts("2024-10-28"))])
    row = jobs.add_vacancy_time_job(spark, folder).collect()[0]
    assert (row.vacancy_days, row.vacancy_months, row.vacancy_years) == (-45, -1, 0)


def test_date_fallbacks_and_report_drops_undated_sites(spark):
    folder = write_exports(
        spark,
        sites=[site("NOTICE", date_start=None, othvr_date=ts("2016-05-01")), site("NEITHER", date_start=None), site("DATED")],
    )
    rows = by_site(jobs.add_vacancy_time_job(spark, folder))
    assert rows["NOTICE"].vacancy_date == dt.date(2016, 5, 1)
    assert rows["NEITHER"].vacancy_date == dt.date(2014, 1, 1)
    assert sorted(by_site(jobs.vacancy_report_job(spark, folder))) == ["DATED"]


def test_deal_summary_counts_open_deals_and_exact_carriers(spark):
    folder = write_exports(
        spark,
        sites=[site("D")],
        deals=[
            deal(1, "D", deal_status=None, reporting_relationship="Sprint"),
            deal(2, "D", deal_status="In Review", reporting_relationship="Regional"),
            deal(3, "D", deal_status="Dead Deal", reporting_relationship="AT&T"),
            # A later version closes deal 4; its older open version must not count.
            deal(4, "D", deal_status="In Review", reporting_relationship="Dish", modified_at=ts("2024-03-01")),
            deal(4, "D", deal_status="Fully Executed", reporting_relationship="Dish", modified_at=ts("2024-04-01")),
            # Modified after the run date: not yet current.
            deal(5, "D", deal_status="In Review", reporting_relationship="Other", modified_at=ts("2024-09-14 00:00:00")),
        ],
    )
    row = jobs.deal_summary_job(spark, folder).collect()[0]
    assert row.deals_in_progress == 2
    assert (row.att_in_progress_deal, row.dish_in_progress_deal, row.tmobile_in_progress_deal) == (False, False, True)
    assert (row.verizon_in_progress_deal, row.other_in_progress_deal) == (False, False)
    report = jobs.attach_deals_job(spark, folder).collect()[0]
    assert report.deals_in_progress == 2


def test_sites_without_deals_get_zero_and_false(spark):
    folder = write_exports(spark, sites=[site("NODEALS")])
    row = jobs.attach_deals_job(spark, folder).collect()[0]
    assert row.deals_in_progress == 0 and row.att_in_progress_deal is False and row.other_in_progress_deal is False


def test_carriers_with_need_counts_each_column_once(spark):
    folder = write_exports(spark, demand_rows=[demand("N", att="High Need / New Coverage", tmo="high need", vzw=None)])
    assert jobs.carriers_with_need_job(spark, folder).collect()[0].carriers_with_need == 1


def test_latest_decom_and_unreadable_dates(spark):
    folder = write_exports(
        spark, decom_rows=[decom(1, "X", "9/6/2024"), decom(2, "X", "2024-08-01"), decom(3, "X", None), decom(4, "Y", "N/A")]
    )
    rows = by_site(jobs.latest_decom_job(spark, folder))
    assert rows["X"].project_id == 1 and rows["X"].created_at == ts("2024-09-06")
    assert rows["Y"].project_id == 4 and rows["Y"].created_at is None
    bad = write_exports(spark, decom_rows=[decom(1, "X", "soon")])
    with pytest.raises(Exception, match="unreadable created_date"):
        jobs.latest_decom_job(spark, bad).collect()
    quarantined = jobs.ingest_decom_job(spark, bad)
    assert quarantined.count() == 0


def test_parse_dates_formats(spark):
    folder = write_exports(
        spark,
        decom_rows=[
            decom(1, "X", "9/6/2024"),
            decom(2, "X", "09/06/2024 14:05"),
            decom(3, "X", "2024-09-06 14:05:33"),
            decom(4, "X", "2024-09-06"),
            decom(5, "X", ""),
        ],
    )
    got = {r.project_id: r.created_at for r in jobs.parse_dates_job(spark, folder).collect()}
    assert got == {1: ts("2024-09-06"), 2: ts("2024-09-06 14:05"), 3: ts("2024-09-06 14:05:33"), 4: ts("2024-09-06"), 5: None}


def _east(lat: float, lon: float, miles: float) -> float:
    """Longitude of the point ``miles`` due east along the same latitude (haversine inverse)."""
    d = miles / EARTH_RADIUS_MILES
    return lon + math.degrees(2 * math.asin(math.sin(d / 2) / math.cos(math.radians(lat))))


def test_radius_boundary_at_high_latitude(spark):
    folder = write_exports(
        spark,
        sites=[site("NORTH", latitude=60.0, longitude=-100.0)],
        towers=[tower(1, "ATT HRR", 60.0, _east(60.0, -100.0, 0.49)), tower(2, "ATT HRR", 60.0, _east(60.0, -100.0, 0.51))],
    )
    pairs = jobs.radius_join_job(spark, folder).collect()
    assert [p.tower_id for p in pairs] == [1]
    assert pairs[0].distance_miles == pytest.approx(0.49, abs=1e-9)


def test_nearest_per_owner_groups_databases(spark):
    folder = write_exports(
        spark,
        sites=[site("S", latitude=45.0, longitude=-75.0)],
        towers=[
            tower(1, "Verizon 2016", 45.0, _east(45.0, -75.0, 0.4)),
            tower(2, "Verizon 2023", 45.0, _east(45.0, -75.0, 0.2)),
            tower(3, None, 45.0, _east(45.0, -75.0, 0.1)),
            tower(4, " Verizon 2023", 45.0, _east(45.0, -75.0, 0.3)),
        ],
    )
    nearest = {(r.site_no, r.owner_group): r.tower_id for r in jobs.nearest_per_owner_job(spark, folder).collect()}
    assert nearest == {("S", "Verizon"): 2, ("S", ""): 4}
    pivot = jobs.pivot_nearby_job(spark, folder).collect()[0]
    assert pivot.verizon_hrr_under_half_mile == "HRR 2" and pivot.att_hrr_under_half_mile is None


def test_radius_join_wraps_at_180_degrees(spark):
    folder = write_exports(
        spark,
        sites=[site("EAST", latitude=10.0, longitude=179.999)],
        towers=[tower(1, "ATT HRR", 10.0, -179.999), tower(2, "ATT HRR", 10.0, 179.0), tower(3, "ATT HRR", None, 179.999)],
    )
    assert [r.tower_id for r in jobs.radius_join_job(spark, folder).collect()] == [1]
    folder = write_exports(
        spark, sites=[site("BEYOND", latitude=10.0, longitude=180.001)], towers=[tower(1, "ATT HRR", 10.0, -179.999), tower(2, "ATT HRR", 10.0, 179.999)]
    )
    assert sorted(r.tower_id for r in jobs.radius_join_job(spark, folder).collect()) == [1, 2]


def test_newest_download_by_number(spark):
    folder = write_exports(
        spark,
        sites=[site("FIN")],
        financials=[
            financial("data.xlsx", "FIN", "1.00"),
            financial("data (9).xlsx", "FIN", "9.00"),
            financial("data (10).xlsx", "FIN", "10.00"),
            financial("data (10).xlsx", "FIN", "11.00"),
            financial("other (99).xlsx", "FIN", "99.00"),
        ],
    )
    assert {r.source_file for r in jobs.latest_snapshot_job(spark, folder).collect()} == {"data (10).xlsx"}
    row = jobs.attach_financials_job(spark, folder).collect()[0]
    assert str(row.monthly_site_operating_expenses) == "10.00"


def test_vacancy_changes_laws(spark):
    # Previous export: A, B vacant; current export: B, C (listed twice) vacant.
    folder = write_exports(
        spark,
        sites=[
            site("A", export_date=P),
            site("B", export_date=P),
            site("B"),
            site("C"),
            site("C"),
        ],
    )
    rows = sorted((r.site_no, r.change) for r in jobs.vacancy_changes_job(spark, folder).collect())
    assert rows == [("A", "No longer naked"), ("C", "New naked site"), ("C", "New naked site")]
    swapped = sorted((r.site_no, r.change) for r in jobs.vacancy_changes_job(spark, folder, previous_date=E, current_date=P).collect())
    assert swapped == [("A", "New naked site"), ("C", "No longer naked"), ("C", "No longer naked")]
    assert jobs.vacancy_changes_job(spark, folder, previous_date=E, current_date=E).count() == 0


def test_first_row_per_site_prefers_unknown_status_and_is_idempotent(spark):
    folder = write_exports(spark, sites=[site("R", site_name="first built"), site("R", status_of_progress=None, site_name="unknown")])
    rows = jobs.first_row_per_site_job(spark, folder).collect()
    assert [r.site_name for r in rows] == ["unknown"]
    from towerlens.plans.report import first_row_per_site

    once = first_row_per_site(jobs.add_vacancy_time_job(spark, folder))
    assert rows_of(first_row_per_site(once).collect()) == rows_of(once.collect())


def test_dated_snapshot_falls_back_to_default_export(spark):
    folder = write_exports(spark, sites=[site("OLD", export_date=P), site("NEW")])
    assert [r.site_no for r in jobs.dated_snapshot_job(spark, folder, run_date=P).collect()] == ["OLD"]
    assert [r.site_no for r in jobs.dated_snapshot_job(spark, folder, run_date=dt.date(2030, 1, 1)).collect()] == ["NEW"]


def test_cluster_roots_chains_and_cycles(spark):
    folder = write_exports(
        spark,
        sites=[
            site("R"),
            site("A1", site_cluster_name="R"),
            site("A2", site_cluster_name="A1"),
            site("A3", site_cluster_name="A2"),
            site("C1", site_cluster_name="C2"),
            site("C2", site_cluster_name="C1"),
            site("D", site_cluster_name="GONE"),
            site("N", site_cluster_name=None),
            site("T", site_cluster_name="C1"),
        ],
    )
    got = {r.site_no: (r.cluster_root, r.hops) for r in jobs.cluster_roots_job(spark, folder).collect()}
    assert got["R"] == ("R", 0) and got["A1"] == ("R", 1) and got["A3"] == ("R", 3)
    for s in ("C1", "C2", "D", "N", "T"):
        assert got[s] == (None, None)


def test_missing_required_column_fails_before_running(spark):
    folder = write_exports(spark, sites=[site("A")])
    broken = spark.read.parquet(f"{folder}/tower_sites.parquet").drop("display_on_web")
    from towerlens.sources.tables import MissingColumnsError, require_columns

    with pytest.raises(MissingColumnsError, match="display_on_web"):
        require_columns(broken, "tower_sites")


def test_write_report_replaces_only_its_partition(spark, tmp_path):
    from towerlens.sources.sinks import read_report, write_report

    table = str(tmp_path / "report")
    a = spark.createDataFrame([("S1",)], "site_no string")
    write_report(a, table, dt.date(2024, 8, 14))
    write_report(a, table, E)
    write_report(spark.createDataFrame([("S2",), ("S3",)], "site_no string"), table, E)
    rows = sorted((r.site_no, r.report_date) for r in read_report(spark, table).collect())
    assert rows == [("S1", dt.date(2024, 8, 14)), ("S2", E), ("S3", E)]


def test_search_requests_round_trip_odd_text(spark, tmp_path):
    from towerlens.sources.sinks import read_search_requests, write_search_requests

    # Made-up names with quotes, commas, a newline and accents.
    rows = [("S1", 'Tower "North", Lévis', 45.0, -71.0, 0.5), ("S2", "two\nlines", None, None, 0.5), ("S3", None, 1.0, 2.0, 0.5)]
    df = spark.createDataFrame(rows, "site_number string, site_name string, latitude double, longitude double, radius double")
    path = write_search_requests(df, str(tmp_path / "requests"), E)
    assert sorted(read_search_requests(spark, path).collect()) == sorted(df.collect())


def test_ingest_fails_before_writing_on_a_bad_schema(spark, tmp_path):
    from towerlens.sources import ingest
    from towerlens.sources.tables import MissingColumnsError

    folder = write_exports(spark, sites=[site("A")], leases=[lease(1, "A")])
    # Made-up broken exports: a missing flag column and a date stored as text.
    spark.read.parquet(f"{folder}/tower_sites.parquet").drop("display_on_web").write.parquet(str(tmp_path / "t1/tower_sites.parquet"))
    spark.read.parquet(f"{folder}/tenant_leases.parquet").withColumn(
        "termination_date", __import__("pyspark.sql.functions", fromlist=["col"]).col("termination_date").cast("string")
    ).write.parquet(str(tmp_path / "t2/tenant_leases.parquet"))
    with pytest.raises(MissingColumnsError, match="display_on_web"):
        ingest.ingest_sites(spark, str(tmp_path / "t1"), str(tmp_path / "out1"))
    with pytest.raises(MissingColumnsError, match="termination_date"):
        ingest.ingest_leases(spark, str(tmp_path / "t2"), str(tmp_path / "out2"))
    assert not (tmp_path / "out1").exists() and not (tmp_path / "out2").exists()


def test_no_download_name_fits_gives_no_rows(spark):
    folder = write_exports(spark, financials=[financial("report.xlsx", "X"), financial("data (x).xlsx", "X")])
    assert jobs.latest_snapshot_job(spark, folder).count() == 0


def test_positions_run_across_files_in_name_order(spark, tmp_path):
    import os

    import pyarrow.parquet as pq

    from towerlens.sources import ingest

    # Made-up exports split over three files each.
    folder = write_exports(
        spark,
        sites=[site(f"S{i:03d}") for i in range(30)],
        financials=[financial("data (2).xlsx" if i % 3 else "data.xlsx", f"S{i:03d}", f"{i}.00") for i in range(30)],
    )
    for name in ("tower_sites", "site_financials"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))

    def rows_in_storage_order(name):
        path = tmp_path / f"{name}.parquet"
        files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
        return [r for f in files for r in pq.read_table(path / f).to_pylist()]

    sites = ingest.ingest_sites(spark, str(tmp_path), str(tmp_path / "out_sites"))
    assert [r.site_no for r in sites.orderBy("src_ord").collect()] == [r["site_no"] for r in rows_in_storage_order("tower_sites")]
    assert sorted(r.src_ord for r in sites.collect()) == list(range(30))

    fin = ingest.ingest_financials(spark, str(tmp_path), str(tmp_path / "out_fin"))
    kept = [r["tower_number"] for r in rows_in_storage_order("site_financials") if r["source_file"] == "data (2).xlsx"]
    assert [r.site_no for r in fin.orderBy("src_ord").collect()] == kept
    assert sorted(r.src_ord for r in fin.collect()) == list(range(len(kept)))
