"""Forecasts and portfolio reports, with expected rows written out by hand.

All sites, leases, deals and downloads are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.tables import deal, decom, financial, lease, site, ts, write_exports
from towerlens import jobs
from towerlens.plans import outlook

E = dt.date(2024, 9, 13)


def test_cluster_members_count_after_any_number_of_hops(spark):
    sites = [site("ROOT"), site("A", site_cluster_name="ROOT"), site("B", site_cluster_name="A", display_on_web=None), site("ALONE"), site("LOST", site_cluster_name="NOWHERE")]
    leases = [
        lease(1, "B", is_active="Yes", monthly_rent=Decimal("10.50")),
        lease(1, "B", is_active="Yes", monthly_rent=Decimal("10.50")),
        lease(2, "B", is_active="Yes", monthly_rent=None),
        lease(3, "A", is_active="yes"),
    ]
    found = sorted(map(tuple, jobs.cluster_vacancy_job(spark, write_exports(spark, sites=sites, leases=leases)).collect()))
    assert found == [("ALONE", 0, 0, None, True), ("ROOT", 2, 1, Decimal("10.50"), False)]


def test_occupancy_changes_in_the_months_in_which_leases_begin_and_end(spark):
    sites = [site("A", date_start=ts("2024-03-31 12:00")), site("A", date_start=None), site("B", date_start=ts("2024-05-02")), site("C", date_start=None)]

    def span(no, key, start, end, rent="100.00"):
        return lease(no, key, commencement_date=start and ts(start), termination_date=end and ts(end), monthly_rent=rent and Decimal(rent))

    leases = [
        span(1, "A", "2020-01-01", "2024-05-31"),
        span(1, "A", "2020-01-01", "2024-05-31"),
        span(2, "A", "2024-04-10", "2024-05-10", None),
        span(3, "A", "2024-06-30", None, "7.00"),
        span(4, "B", "2024-08-31", "2024-08-31"),
        span(5, "B", "2024-07-31 23:00", "2024-08-01", None),
        span(6, "C", "2020-01-01", None),
        span(7, "B", None, None),
    ]
    found = jobs.monthly_occupancy_job(spark, write_exports(spark, sites=sites, leases=leases)).orderBy("month_end").collect()
    assert [(r["month_end"].month, r["standing_sites"], r["leased_sites"], r["monthly_rent"], r["vacant_share"]) for r in found] == [
        (3, 1, 1, Decimal("100.00"), 0.0),
        (4, 1, 1, Decimal("100.00"), 0.0),
        (5, 2, 0, None, 1.0),
        (6, 2, 1, Decimal("7.00"), 0.5),
        (7, 2, 2, Decimal("7.00"), 0.0),
        (8, 2, 1, Decimal("7.00"), 0.5),
    ]


def test_removed_sites_that_still_cost(spark):
    rows = [
        decom(1, "A", "9/1/2020", property_restored_date=ts("2024-09-13 20:00")),
        decom(2, "LATER", "9/1/2020", property_restored_date=ts("2024-09-14")),
        decom(3, "AGAIN", "9/1/2020", property_restored_date=ts("2021-01-01")),
        decom(4, "AGAIN", "9/1/2022"),
        decom(5, "FREE", None, property_restored_date=ts("2021-01-01")),
    ]
    costs = [financial("data (1).xlsx", key, "0.00" if key == "FREE" else "5.00") for key in ("A", "LATER", "AGAIN", "FREE")] + [financial("data.xlsx", "A", "9.00")]
    folder = write_exports(spark, decom_rows=rows, financials=costs, leases=[lease(1, "A", is_active="Yes"), lease(1, "A", is_active="Yes"), lease(2, "A")])
    assert [tuple(r) for r in jobs.removed_sites_still_costing_job(spark, folder).collect()] == [("A", 1, E, 0, Decimal("5.00"), Decimal("5.00"), 1)]


def test_deals_of_the_second_tracker_count_by_their_newest_download(spark):
    header = "Deal Number,Site Number,Deal Status,Reporting Relationship,Created Date,Comments\n"
    files = [
        (1, "Leasing Project9_11_2024, 9_24_16 PM.csv", header + "7,A,Open,AT&T,,\n8,A,Dead Deal,Dish,,\n,A,,Sprint,,\n,A,,Sprint,,\n"),
        (2, "Leasing Project9_11_2024, 10_24_16 AM.csv", header + "7,B,Open,AT&T,,\n8,A,Open,Dish,,\n"),
        (3, "Leasing Project9_14_2024, 1_00_00 AM.csv", header + "9,B,Open,Other,,\n"),
        (4, "undated.csv", header + "10,B,Open,Other,,\n"),
    ]
    folder = write_exports(spark, sites=[site("A"), site("B")], deals=[deal(1, "A")])
    spark.createDataFrame(files, "file_id bigint, file_name string, content string").write.parquet(f"{folder}/tracker_downloads.parquet")
    found = jobs.second_tracker_deals_job(spark, folder)
    assert found.columns[3:] == ["att_tracker_deal", "dish_tracker_deal", "tmobile_tracker_deal", "verizon_tracker_deal", "other_tracker_deal"]
    assert [tuple(r) for r in found.collect()] == [("A", 1, 3, True, False, True, False, False)]


def test_outlook_follows_the_carrier_and_the_stage(spark):
    def version(no, status, day, site_no="X", carrier="AT&T"):
        return deal(no, site_no, deal_status=status, modified_at=ts(day), reporting_relationship=carrier)

    deals = [
        version(1, "In Review", "2024-01-01"),
        version(1, "Fully Executed", "2024-01-11 12:00"),
        version(2, "In Review", "2024-01-01"),
        version(2, "Dead Deal", "2024-02-01"),
        version(3, "In Review", "2024-01-01", carrier=None),
        version(3, "Fully Executed", "2024-01-02", carrier=None),
        version(4, "In Review", "2024-05-01", "A"),
        version(5, None, "2024-05-01", "A", None),
        version(6, "In Review", "2024-05-01", "A", None),
        version(7, "In Review", "2024-05-01", "NOT VACANT"),
    ]
    found = sorted(jobs.deal_outlook_job(spark, write_exports(spark, sites=[site("A")], deals=deals)).collect())
    assert [(r["deal_id"], *r[4:]) for r in found] == [(4, 2, 0.5, 10.5), (5, 0, None, None), (6, 1, 1.0, 1.0)]


def test_score_bands_are_exact_at_their_edges(spark):
    scores = [0.0, 0.1, 0.3, 0.6, 0.7, 0.9, 1.0, 1.01, -0.1, None, float("nan"), 0.29999999999999993]
    demand = spark.createDataFrame([(str(i), s, None, None) for i, s in enumerate(scores)], "site_no string, att_tlup double, tmo_tlup double, vzw_tlup double")
    deals = jobs.read_table(spark, write_exports(spark, deals=[deal(1, "2", created_at=ts("2024-05-01"), deal_status="Fully Executed"), deal(2, "2", created_at=ts("2024-04-30"))]), "leasing_deals")
    found = {r["score_band"]: (r["sites"], r["sites_with_deal"], r["sites_executed"]) for r in outlook.demand_score_check(demand, deals).where("carrier = 'AT&T'").collect()}
    assert found == {0: (1, 0, 0), 1: (1, 0, 0), 2: (1, 0, 0), 3: (1, 1, 1), 6: (1, 0, 0), 7: (1, 0, 0), 9: (2, 0, 0), None: (4, 0, 0)}


def test_forecast_beats_one_probability_for_all_sites(spark, medium_dir):
    day = outlook.FORECAST_DAY
    found = jobs.deal_forecast_job(spark, medium_dir)
    deals = spark.read.parquet(f"{medium_dir}/leasing_deals.parquet")
    new = deals.where((F.to_date("created_at") >= F.lit(day)) & (F.to_date("created_at") < F.lit(day + dt.timedelta(days=90))))
    judged = found.join(new.select(F.col("site_number").alias("site_no"), F.lit(1.0).alias("y")).distinct(), "site_no", "left").na.fill(0.0, ["y"])
    n, rate, error = judged.agg(F.count("*"), F.avg("y"), F.avg(F.pow(F.col("deal_probability") - F.col("y"), 2))).first()
    assert n >= 500 and error < rate * (1 - rate)
    # Nothing that happened from the forecast day on plays a part.
    sites = spark.read.parquet(f"{medium_dir}/tower_sites.parquet").where(F.col("export_date") == F.lit(E))
    before = outlook.deal_forecast(sites, deals.where(F.col("modified_at") < F.lit(day).cast("timestamp_ntz")))
    assert sorted(before.collect()) == sorted(found.collect())
    assert {r["deal_probability"] for r in outlook.deal_forecast(sites.limit(3), deals.limit(0)).collect()} == {0.0}
