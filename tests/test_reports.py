"""Reports, changes and strict inputs, with expected rows written out by hand.

All sites, leases, names and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.tables import decom, deal, financial, lease, site, ts, write_exports
from towerlens import jobs
from towerlens.config import FINANCIAL_MEASURES
from towerlens.functions.dates import try_parse_mixed_timestamp
from towerlens.functions.text import tidy_key
from towerlens.operators.proximity import radius_join
from towerlens.plans.history import vacancy_duration_bands
from towerlens.sources import sinks
from towerlens.sources.tables import REQUIRED_COLUMNS, MissingColumnsError, require_columns

PREVIOUS = dt.date(2024, 8, 14)


def test_returned_report_outlives_a_rerun(spark):
    folder = write_exports(spark, sites=[site("A"), site("B")])
    first = jobs.vacancy_report_job(spark, folder)
    second = jobs.write_report_job(spark, folder)
    assert [r.site_no for r in first.collect()] == ["A", "B"]
    assert second.count() == 2


def test_report_by_first_lease_differs_in_dates_only(spark):
    leases = [lease(1, "T", termination_date=ts("2018-01-01")), lease(2, "T", termination_date=ts("2022-06-30"))]
    folder = write_exports(spark, sites=[site("T"), site("N")], leases=leases)
    latest = {r.site_no: r.asDict() for r in jobs.vacancy_report_job(spark, folder).collect()}
    first = {r.site_no: r.asDict() for r in jobs.vacancy_report_by_first_lease_job(spark, folder).collect()}
    assert latest["T"]["vacancy_date"] == "06/30/2022" and first["T"]["vacancy_date"] == "01/01/2018"
    assert first["N"] == latest["N"]
    dated = {"tenant_termination_date", "vacancy_date", "vacancy_months", "vacancy_years"}
    assert {k for k in first["T"] if first["T"][k] != latest["T"][k]} == dated


def test_changes_between_saved_reports(spark):
    folder = write_exports(spark, sites=[site("A", export_date=PREVIOUS), site("B", export_date=PREVIOUS), site("B"), site("C")])
    found = sorted((r.site_no, r.change) for r in jobs.saved_report_changes_job(spark, folder).collect())
    assert found == [("A", "No longer naked"), ("C", "New naked site")]


def test_decommission_prospects_are_ranked_by_cost(spark):
    old = [lease(i, key, termination_date=ts("2015-01-01")) for i, key in enumerate("ABCDE")]
    folder = write_exports(
        spark,
        sites=[site(key) for key in "ABCDE"],
        leases=old,
        deals=[deal(1, "D")],
        decom_rows=[decom(1, "E", None)],
        financials=[financial("data.xlsx", "A", "50.00"), financial("data.xlsx", "B", "70.00")],
    )
    found = sorted((r.cost_rank, r.site_no) for r in jobs.decommission_prospects_job(spark, folder).collect())
    assert found == [(1, "B"), (2, "A"), (3, "C")]


def test_one_row_per_lease_despite_copies(spark):
    once = lease(7, "T", termination_date=ts("2020-01-01"))
    folder = write_exports(spark, sites=[site("T"), site("T"), site("N")], leases=[once, once, lease(8, "T", termination_date=ts("2030-01-01"))])
    found = sorted((r.lease_no, r.site_no, r.vacancy_days < 0) for r in jobs.vacancy_time_per_lease_job(spark, folder).collect())
    assert found == [(7, "T", False), (8, "T", True)]


def test_future_vacancies_are_not_yet_vacant(spark):
    rows = [(dt.date(2024, 9, 13), "Naked", f"S{days}", days) for days in (-400, -1, 0, 364, 365, 1095, 1825)]
    history = spark.createDataFrame(rows, "export_date date, vacancy_status string, site_no string, vacancy_days bigint")
    found = {r.duration_band: r.sites for r in vacancy_duration_bands(history).collect()}
    assert found == {"not yet vacant": 2, "under 1 year": 2, "1 to 3 years": 1, "3 to 5 years": 1, "5 years or more": 1}


@pytest.mark.parametrize("text", ["2024-09-06 10:00:60", "9/6/2024\n", "09/06/2024 9:05", "2024-09-06 24:00:00", "13/1/2024"])
def test_unreadable_dates_give_nothing(spark, text):
    row = spark.createDataFrame([(text,)], "created string").select(try_parse_mixed_timestamp("created").alias("t")).first()
    assert row.t is None


def test_tidy_keys_lose_any_outer_white_space(spark):
    row = spark.createDataFrame([("\t us-1 2 \n",), (None,)], "k string").select(tidy_key(F.col("k")).alias("k")).collect()
    assert row[0].k.startswith("US-1 2") and not row[0].k.endswith("\n") and row[1].k is None


def test_search_requests_keep_names_byte_for_byte(spark, tmp_path):
    names = [" lead and trail ", "", None, "\ttab", 'quo"te, comma', "two\nlines", "N", "\\N", "\\\\N", "ends in \\", "\\", "a\r\nb\r", "\\r\\\r\\n", "\0"]
    rows = [(f" {i} ", name, 1.5, -2.5, 0.5) for i, name in enumerate(names)]
    path = sinks.write_search_requests(spark.createDataFrame(rows, sinks.SEARCH_REQUEST_SCHEMA), str(tmp_path), PREVIOUS)
    assert {r["site_number"]: tuple(r) for r in sinks.read_search_requests(spark, path).collect()} == {r[0]: r for r in rows}


@pytest.mark.parametrize("measure", FINANCIAL_MEASURES)
def test_mistyped_measures_stop_the_report(spark, measure):
    folder = write_exports(spark, sites=[site("A")])
    exports = jobs.load_exports(spark, folder)
    spoiled = exports.financials.withColumn(measure, F.lit("12.50"))
    with pytest.raises(MissingColumnsError, match=measure):
        require_columns(spoiled, "site_financials")
    with pytest.raises(MissingColumnsError, match=f"missing {measure}"):
        require_columns(exports.financials.drop(measure), "site_financials")


def test_a_mistyped_table_fails_before_anything_is_written(spark, tmp_path):
    folder = write_exports(spark, sites=[site("A")])
    kept = [t for t in REQUIRED_COLUMNS if t != "site_financials"]
    for table in kept:
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    spark.read.parquet(f"{folder}/site_financials.parquet").withColumn("gross_monthly_rent", F.lit("12.50")).write.parquet(f"{tmp_path}/site_financials.parquet")
    with pytest.raises(MissingColumnsError, match="gross_monthly_rent is string, expected decimal"):
        jobs.vacancy_report_job(spark, str(tmp_path))
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jobs.output_path(spark, str(tmp_path), "vacancy_report"))
    assert not written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(written)


def test_building_a_radius_join_starts_no_job(spark):
    towers = spark.createDataFrame([(1, "ATT", "T", 40.0, -90.0)], "tower_id bigint, site_owner string, site_name string, latitude double, longitude double")
    sites = spark.createDataFrame([("A", 40.0, -90.0)], "site_no string, latitude double, longitude double")
    spark.sparkContext.setJobGroup("plan-only", "no job is expected")
    radius_join(sites, towers)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_merging_run_dates_in_any_order(spark):
    deals = [deal(1, "A", deal_status="Open", modified_at=ts("2024-08-01")), deal(1, "A", deal_status="Dead Deal", modified_at=ts("2024-09-01"))]
    folder = write_exports(spark, deals=deals)
    later = jobs.merge_deal_updates_job(spark, folder).collect()
    earlier = jobs.merge_deal_updates_job(spark, folder, export_date=PREVIOUS).collect()
    assert [r.deal_status for r in later] == ["Dead Deal"] and [r.deal_status for r in earlier] == ["Open"]
