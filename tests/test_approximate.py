"""The approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import data_root
from towerlens import jobs
from towerlens.plans.stats import approx_distinct_deal_sites


def test_vacancy_day_quantiles_are_values_within_one_percent_of_rank(spark):
    tables = f"{data_root()}/sf0.01"
    exact = {}
    for r in jobs.add_vacancy_time_job(spark, tables).select("vacancy_status", "vacancy_days").collect():
        exact.setdefault(r.vacancy_status, []).append(r.vacancy_days)
    for row in jobs.approx_vacancy_days_quantiles_job(spark, tables).collect():
        values = sorted(exact[row.vacancy_status])
        n = len(values)
        assert row.sites == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, row.p50_days), (0.9, row.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not a value of the group"
            assert min(abs(rank - target) for rank in ranks) <= slack


def test_distinct_deal_sites_within_five_percent(spark):
    tables = f"{data_root()}/sf0.01"
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    counted = spark.read.parquet(f"{tables}/leasing_deals.parquet").groupBy(month, "reporting_relationship")
    counted = counted.agg(F.count_distinct("deal_id").alias("deals"), F.count_distinct("site_number").alias("sites"))
    exact = {(r.month, r.reporting_relationship): (r.deals, r.sites) for r in counted.collect()}
    rows = jobs.approx_distinct_deal_sites_job(spark, tables).collect()
    assert len(rows) == len(exact)
    close = 0
    for r in rows:
        deals, sites = exact[(r.month, r.reporting_relationship)]
        assert r.deals == deals and r.sites <= r.deals
        close += abs(r.sites - sites) <= 0.05 * sites
    assert close >= 0.95 * len(rows)


def test_no_deal_carries_a_sketch_of_its_own(spark):
    from tests.tables import DEAL_SCHEMA, deal

    # Made-up deals: three on two sites for one carrier, one without carrier and site.
    rows = [deal(1, "A"), deal(2, "A"), deal(3, "B"), deal(3, "B"), deal(4, None, reporting_relationship=None)]
    counted = approx_distinct_deal_sites(spark.createDataFrame(rows, DEAL_SCHEMA))
    sketches = [line for line in counted._jdf.queryExecution().executedPlan().toString().splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("deal_id" in line for line in sketches)
    assert {(r.reporting_relationship, r.deals, r.sites) for r in counted.collect()} == {("AT&T", 3, 2), (None, 1, 0)}
