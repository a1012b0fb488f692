"""Plans stay safe when one key holds a large share of the rows.

Per-site and per-deal reductions must combine on the map side (a partial aggregate
before the shuffle), so a hot key reaches the shuffle as one row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.tables import DEAL_SCHEMA, deal, ts
from towerlens.operators.deals import deal_summary, open_deals
from towerlens.operators.leases import lease_profile
from towerlens.plans.report import first_demand_per_site
from towerlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _partial_before_exchange(plan: str, function: str) -> bool:
    return f"partial_{function}" in plan


def test_deal_summary_combines_a_hot_site_map_side(spark):
    # Made-up feed: one site carries a third of all deal versions.
    rows = []
    for i in range(600):
        site = "HOT" if i % 3 == 0 else f"S{i}"
        rows.append(deal(i, site, modified_at=ts("2024-01-01") + dt.timedelta(minutes=i)))
    feed = spark.createDataFrame(rows, DEAL_SCHEMA).repartition(12)
    summary = deal_summary(open_deals(feed, dt.date(2024, 9, 13)))
    plan = _plan(summary)
    assert _partial_before_exchange(plan, "count") and _partial_before_exchange(plan, "max_by")
    hot = summary.where(F.col("site_no") == "HOT").collect()[0]
    assert hot.deals_in_progress == 200 and hot.att_in_progress_deal


def test_per_site_picks_and_profiles_are_partial_aggregates(spark, small_dir):
    leases = read_table(spark, small_dir, "tenant_leases")
    assert _partial_before_exchange(_plan(lease_profile(leases)), "count")
    demand = read_table(spark, small_dir, "carrier_demand")
    assert _partial_before_exchange(_plan(first_demand_per_site(demand)), "min_by")


def test_previous_in_group_spreads_a_long_history_over_ranges(spark):
    from collections import Counter

    from towerlens.operators.scan import previous_in_group

    # Made-up versions: one deal with 400 versions, others with a few, statuses cycling.
    statuses = ["A", "B", None, "C"]
    rows = [(1, i, statuses[i % 4]) for i in range(400)]
    rows += [(d, i, statuses[(d + i) % 4]) for d in range(2, 60) for i in range(d % 5)]
    df = spark.createDataFrame(rows, "deal_id bigint, t bigint, status string")
    got = previous_in_group(df, "deal_id", "t", "status", "prev", ranges=9).where("has_previous")
    want = Counter()
    by_deal = {}
    for d, t, s in rows:
        by_deal.setdefault(d, []).append((t, s))
    for versions in by_deal.values():
        versions.sort()
        for (_, a), (_, b) in zip(versions, versions[1:]):
            want[(a, b)] += 1
    assert Counter((r.prev, r.status) for r in got.collect()) == want


def test_summaries_do_not_read_comments(spark, odd_dir):
    from towerlens import jobs

    for job in (jobs.deal_summary_job, jobs.stale_deal_audit_job):
        plan = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in plan and "comments:" not in plan
