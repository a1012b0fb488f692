"""Plans for leasing teams and the CSV download ingest, with expected rows written out by hand.

All sites, leases, towers and downloads are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.tables import deal, lease, site, tower, ts, write_exports
from towerlens import jobs
from towerlens.plans import leasing
from towerlens.sources import deal_exports


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_every_reason_is_judged_by_itself(spark):
    sites = [
        site("OK"),
        site("OK"),
        site("MANY", display_on_web=None, othvr_date=ts("2024-01-01"), date_start=ts("2024-01-01")),
        site("SHARED", site_cluster_name="OK", display_on_web="No"),
        site("PENDING"),
        site("OPEN"),
        # The report keeps the row of unknown status, which has no start date.
        site("UNDATED"),
        site("UNDATED", status_of_progress="N/A", date_start=None),
        site("DATED", date_start=ts("2015-01-01")),
        site("DATED", date_start=None),
    ]
    leases = [
        lease(1, "MANY", is_active="Yes", termination_date=None),
        lease(2, "SHARED", is_active="Yes"),
        lease(3, "PENDING", termination_date=None, commencement_date=ts("2024-01-01")),
        lease(4, "OPEN", termination_date=None),
        lease(5, "OK"),
    ]
    folder = write_exports(spark, sites=sites, leases=leases)
    found = {r["site_no"]: {k for k in leasing.REASONS if r[k]} for r in jobs.vacancy_exclusions_job(spark, folder).collect()}
    assert found == {
        "OK": set(),
        "MANY": {"active_lease", "recent_with_lease", "unmarketable", "recently_stacked", "open_ended_lease"},
        "SHARED": {"not_eligible", "active_lease"},
        "PENDING": {"pending_lease", "open_ended_lease"},
        "OPEN": {"open_ended_lease"},
        "UNDATED": {"no_start_date"},
        "DATED": set(),
    }


def test_exclusions_agree_with_the_report(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = jobs.vacancy_exclusions_job(spark, folder).collect()
        assert all(r["on_report"] is not any(r[k] for k in leasing.REASONS) for r in rows)
        assert sorted(r["site_no"] for r in rows if r["on_report"]) == [r["site_no"] for r in jobs.vacancy_report_job(spark, folder).collect()]


def test_upcoming_vacancies_count_each_lease_once(spark):
    active = dict(is_active="Yes")
    leases = [
        lease(1, "A", termination_date=ts("2025-01-01 10:00"), **active),
        lease(1, "A", termination_date=ts("2025-01-01 10:00"), **active),
        lease(2, "A", termination_date=ts("2024-10-01"), monthly_rent=None, **active),
        lease(3, "A", termination_date=ts("2026-03-13 23:00")),
        lease(4, "LATE", termination_date=ts("2026-03-14"), **active),
        lease(5, "TODAY", termination_date=ts("2024-09-13 12:00"), **active),
        lease(6, "OPEN", termination_date=ts("2025-01-01"), **active),
        lease(7, "OPEN", termination_date=None),
        lease(8, "UNLISTED", termination_date=ts("2025-01-01"), **active),
        lease(9, "INACTIVE", termination_date=ts("2025-01-01"), is_active="yes"),
        lease(10, "FREE", termination_date=ts("2024-09-14"), monthly_rent=None, **active),
    ]
    folder = write_exports(spark, sites=[site(s) for s in ("A", "A", "LATE", "TODAY", "OPEN", "INACTIVE", "FREE")], leases=leases)
    found = sorted(map(tuple, jobs.upcoming_vacancies_job(spark, folder).collect()))
    assert found == [("A", day("2026-03-13"), 546, 2, Decimal("1000.00")), ("FREE", day("2024-09-14"), 1, 1, None)]


def test_vacancy_periods_lie_between_covered_days(spark):
    def span(no, site_no, start, end):
        return lease(no, site_no, commencement_date=start and ts(start), termination_date=end and ts(end))

    leases = [
        span(1, "A", "2010-01-01", "2012-01-01"),
        span(1, "A", "2010-01-01", "2012-01-01"),
        span(2, "A", "2010-06-01", "2011-01-01"),
        span(3, "A", "2012-01-01 09:00", "2013-01-01 17:00"),
        span(4, "A", "2013-01-03", "2013-02-01"),
        span(5, "A", "2012-12-01", "2012-12-01 20:00"),
        span(6, "A", None, "2013-01-03"),
        span(7, "A", "2014-02-01", None),
        span(8, "A", "2020-01-01", "2021-01-01"),
        span(9, "B", "2010-01-01", "2011-01-01"),
    ]
    folder = write_exports(spark, leases=leases)
    assert sorted(map(tuple, jobs.vacancy_periods_job(spark, folder).collect())) == [
        ("A", day("2013-01-01"), day("2013-01-03"), 2),
        ("A", day("2013-02-01"), day("2014-02-01"), 365),
    ]


def test_relocation_leads_name_the_nearest_vacant_site(spark):
    sites = [site("B", latitude=40.001), site("A", latitude=40.001), site("FAR", latitude=40.005), site("TAKEN"), site("LOST", latitude=None)]
    towers = [tower(1, "Verizon 2023", 40.0, -90.0), tower(2, None, 40.006, -90.0, "North"), tower(3, " AT&T", 41.0, -90.0), tower(4, " AT&T", 40.001, -90.0)]
    folder = write_exports(spark, sites=sites, leases=[lease(1, "TAKEN", is_active="Yes")], deals=[deal(1, "A"), deal(2, "A")], towers=towers)
    found = {r["tower_id"]: r for r in jobs.relocation_leads_job(spark, folder).collect()}
    assert {k: (r["tower_name"], r["owner_group"], r["site_no"], r["deals_in_progress"], r["vacant_sites_near"]) for k, r in found.items()} == {
        1: ("HRR 1", "Verizon", "A", 2, 3),
        2: ("North", None, "FAR", 0, 3),
        4: ("HRR 4", "", "A", 2, 3),
    }
    assert abs(found[1]["distance_miles"] - 0.0691) < 1e-4 and found[4]["distance_miles"] == 0


HEADER = "Deal Number,Site Number,Deal Status,Reporting Relationship,Created Date,Comments"


def test_downloads_are_read_by_header_and_bad_records_set_aside(spark, tmp_path):
    # Made-up downloads: columns in another order, quoted line breaks, a record cut short.
    files = [
        (1, "Leasing Project9_11_2024, 9_24_16 AM.csv", f'{HEADER}\r\n7, US-1 ,N/A,AT&T,9/6/2024,"two\r\nlines, ""so"" \\n"\r\n\r\n8,US-2,,,TBD,\r\n9,US-3\r\n10,US-4,Open,Dish,,x\r\n'),
        (2, "Leasing Project2_30_2024.csv", "Comments,Created Date,Extra,Reporting Relationship,Deal Status,Site Number,Deal Number\nc,2024-09-06,e,r,s,US-5,11\n,2/30/2024,,,,,12\n"),
        (3, "x.csv", "Deal Number,Comments\n1,2\n"),
        (4, "y.csv", ""),
        (5, "z.csv", HEADER),
    ]
    downloads = spark.createDataFrame(files, "file_id bigint, file_name string, content string")
    quarantine = str(tmp_path / "quarantine")
    deals = deal_exports.ingest_deal_exports(spark, downloads, str(tmp_path / "deals"), quarantine)
    first = files[0][1]
    assert sorted(map(tuple, deals.collect())) == [
        (1, 1, first, day("2024-09-11"), "7", " US-1 ", None, "AT&T", ts("2024-09-06"), 'two\r\nlines, "so" \\n'),
        (1, 4, first, day("2024-09-11"), "10", "US-4", "Open", "Dish", None, "x"),
        (2, 1, files[1][1], None, "11", "US-5", "s", "r", ts("2024-09-06"), "c"),
    ]
    aside = {(r["file_id"], r["record_no"], r["problem"]) for r in spark.read.parquet(quarantine).collect()}
    assert aside == {
        (1, 2, "unreadable created date"),
        (1, 3, "wrong number of fields"),
        (2, 2, "unreadable created date"),
        (3, None, "a column is missing"),
        (4, None, "a column is missing"),
    }
