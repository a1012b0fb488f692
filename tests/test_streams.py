"""Streaming jobs: any batching and a stop-and-resume give the same final tables."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from tests.duck import rows_of, assert_same_rows, duck_connection
from towerlens.operators.deals import current_deals, deal_summary, open_deals
from towerlens.reference_sql import reference_sql
from towerlens.sources import deal_log
from towerlens.streaming import deals as streams


def split_feed(source: str, parts: int, folder: str, first: int | None = None):
    """Write the feed as ``parts`` files in ingested_at order (ties kept together)."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(source).sort_by("ingested_at")
    times = table.column("ingested_at").to_pylist()
    n = len(times)
    cuts = [0]
    for k in range(1, parts):
        i = max(cuts[-1], n * k // parts)
        while 0 < i < n and times[i] == times[i - 1]:
            i += 1
        cuts.append(min(i, n))
    cuts.append(n)
    paths = []
    for k in range(parts):
        paths.append(os.path.join(folder, f"part-{k:03d}.parquet"))
    wanted = range(parts) if first is None else range(first)
    for k in wanted:
        pq.write_table(table.slice(cuts[k], cuts[k + 1] - cuts[k]), paths[k])
        stamp = time.time() - 1000 + k
        os.utime(paths[k], (stamp, stamp))
    return paths, table, cuts


def add_remaining(table, cuts, paths, start):
    for k in range(start, len(paths)):
        pq.write_table(table.slice(cuts[k], cuts[k + 1] - cuts[k]), paths[k])
        stamp = time.time() - 500 + k
        os.utime(paths[k], (stamp, stamp))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="towerlens-stream-")


def test_deal_feed_stream_in_batches_equals_one_merge(spark, odd_dir, work):
    feed = f"{odd_dir}/leasing_deals.parquet"
    split_feed(feed, 5, f"{work}/feed")
    stream = streams.read_deal_stream(spark, f"{work}/feed", max_files_per_trigger=1)
    streams.deal_feed_stream(spark, stream, f"{work}/table", f"{work}/ckpt")
    assert len([p for p in os.listdir(f"{work}/table") if p.startswith("batch=")]) == 5
    result = deal_log.read_current(spark, f"{work}/table")
    assert_same_rows(result, duck_connection(odd_dir).sql(reference_sql("deal_feed_stream")), "deal_feed_stream")


def test_deal_feed_stream_resumes_after_a_stop(spark, odd_dir, work):
    feed = f"{odd_dir}/leasing_deals.parquet"
    paths, table, cuts = split_feed(feed, 4, f"{work}/feed", first=2)
    stream = streams.read_deal_stream(spark, f"{work}/feed", max_files_per_trigger=1)
    streams.deal_feed_stream(spark, stream, f"{work}/table", f"{work}/ckpt")
    add_remaining(table, cuts, paths, 2)
    stream = streams.read_deal_stream(spark, f"{work}/feed", max_files_per_trigger=1)
    streams.deal_feed_stream(spark, stream, f"{work}/table", f"{work}/ckpt")
    result = deal_log.read_current(spark, f"{work}/table")
    assert_same_rows(result, duck_connection(odd_dir).sql(reference_sql("deal_feed_stream")), "resumed")


def test_merge_does_not_depend_on_batches_or_repeats(spark, odd_dir, work):
    feed = spark.read.parquet(f"{odd_dir}/leasing_deals.parquet")
    whole = deal_log.merge_deal_updates(spark, feed, f"{work}/one", 0, f"{work}/whole")
    a, b = feed.randomSplit([0.5, 0.5], seed=3)
    deal_log.merge_deal_updates(spark, b, f"{work}/two", 0, f"{work}/first")
    once = deal_log.merge_deal_updates(spark, a, f"{work}/two", 1, f"{work}/once")
    twice = deal_log.merge_deal_updates(spark, a, f"{work}/two", 1, f"{work}/twice")
    # The earlier result stays readable after the rerun.
    assert rows_of(whole.collect()) == rows_of(twice.collect()) == rows_of(once.collect())


def test_saved_deals_start_a_new_series_of_batches(spark, odd_dir, work):
    feed = spark.read.parquet(f"{odd_dir}/leasing_deals.parquet")
    old, new = feed.randomSplit([0.7, 0.3], seed=11)
    saved = deal_log.merge_deal_updates(spark, old, f"{work}/old", 0, f"{work}/saved")
    deal_log.append_batch(saved, f"{work}/new", 0)
    merged = deal_log.merge_deal_updates(spark, new, f"{work}/new", 1, f"{work}/merged")
    assert rows_of(merged.collect()) == rows_of(current_deals(feed).collect())


def test_deals_leave_the_summary_when_they_close_or_move(spark, work):
    from tests.tables import DEAL_SCHEMA, deal, ts

    # Made-up versions: deal 1 closes, deal 2 changes its carrier, an older version of deal 3 comes late.
    arrivals = [
        [deal(1, "A"), deal(2, "B"), deal(3, "B", modified_at=ts("2024-03-01"), deal_status="Dead Deal"), deal(4, None)],
        [
            deal(1, "A", modified_at=ts("2024-04-01"), deal_status="Dead Deal"),
            deal(2, "B", modified_at=ts("2024-04-01"), reporting_relationship="Dish"),
            deal(3, "B", modified_at=ts("2024-01-01")),
        ],
    ]
    for k, rows in enumerate(arrivals):
        spark.createDataFrame(rows, DEAL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/feed")
        stream = streams.read_deal_stream(spark, f"{work}/feed")
        streams.open_deal_summary_stream(spark, stream, f"{work}/summary", f"{work}/ckpt")
        found = sorted((r.site_no, r.deals_in_progress, r.att_in_progress_deal, r.dish_in_progress_deal) for r in streams.read_summary(spark, f"{work}/summary").collect())
        assert found == ([("A", 1, True, False), ("B", 1, True, False)], [("B", 1, False, True)])[k]


def test_open_deal_summary_costs_no_python_call_or_state_per_deal(spark, work):
    from tests.tables import DEAL_SCHEMA, deal

    # Made-up deals, one on each of 50 sites.
    spark.createDataFrame([deal(i, f"S{i}") for i in range(50)], DEAL_SCHEMA).write.parquet(f"{work}/feed")
    query = streams.open_deal_summary_stream(spark, streams.read_deal_stream(spark, f"{work}/feed"), f"{work}/summary", f"{work}/ckpt")
    assert query.recentProgress and not any(batch["stateOperators"] for batch in query.recentProgress)
    plan = query._jsq.explainInternal(False)
    assert "parquet" in plan.lower() and "Pandas" not in plan and "Python" not in plan
    assert streams.read_summary(spark, f"{work}/summary").count() == 50


def test_deal_activity_stream_in_batches(spark, odd_dir, work):
    split_feed(f"{odd_dir}/leasing_deals.parquet", 3, f"{work}/feed")
    stream = streams.read_deal_stream(spark, f"{work}/feed", max_files_per_trigger=1)
    streams.deal_activity_stream(spark, stream, f"{work}/out", f"{work}/ckpt")
    result = streams.read_activity(spark, f"{work}/out")
    assert_same_rows(result, duck_connection(odd_dir).sql(reference_sql("deal_activity_stream")), "activity")


def test_late_versions_go_to_the_side_output(spark, work):
    from tests.tables import DEAL_SCHEMA, deal, ts

    # Made-up feed: deal 2's version arrives after deal 1's version that is 61 days newer.
    first = [deal(1, "S", modified_at=ts("2024-06-01"), ingested_at=ts("2024-06-01"))]
    second = [
        deal(2, "S", modified_at=ts("2024-04-01"), ingested_at=ts("2024-06-02")),
        deal(3, "S", modified_at=ts("2024-05-15"), ingested_at=ts("2024-06-02"), deal_status="Dead Deal"),
    ]
    for k, rows in enumerate((first, second)):
        spark.createDataFrame(rows, DEAL_SCHEMA).coalesce(1).write.parquet(f"{work}/staging/{k}")
        os.makedirs(f"{work}/feed", exist_ok=True)
        part = [f for f in os.listdir(f"{work}/staging/{k}") if f.endswith(".parquet")][0]
        os.link(f"{work}/staging/{k}/{part}", f"{work}/feed/part-{k:03d}.parquet")
        stamp = time.time() - 100 + k
        os.utime(f"{work}/feed/part-{k:03d}.parquet", (stamp, stamp))
    stream = streams.read_deal_stream(spark, f"{work}/feed", max_files_per_trigger=1)
    streams.deal_activity_stream(spark, stream, f"{work}/out", f"{work}/ckpt")
    assert [r.deal_id for r in streams.read_late(spark, f"{work}/out").collect()] == [2]
    counts = {(str(r.activity_date), r.versions, r.closed) for r in streams.read_activity(spark, f"{work}/out").collect()}
    assert counts == {("2024-06-01", 1, 0), ("2024-05-15", 1, 1)}


def test_deal_dedup_stream_writes_each_version_once(spark, odd_dir, work):
    paths, table, cuts = split_feed(f"{odd_dir}/leasing_deals.parquet", 3, f"{work}/feed", first=2)
    # Re-send the first file's rows later, as a third arrival.
    pq.write_table(pq.read_table(paths[0]), f"{work}/feed/part-009.parquet")
    stream = streams.read_deal_stream(spark, f"{work}/feed", max_files_per_trigger=1)
    streams.deal_dedup_stream(spark, stream, f"{work}/out", f"{work}/ckpt")
    add_remaining(table, cuts, paths, 2)
    stream = streams.read_deal_stream(spark, f"{work}/feed", max_files_per_trigger=1)
    streams.deal_dedup_stream(spark, stream, f"{work}/out", f"{work}/ckpt")
    result = spark.read.parquet(f"{work}/out")
    assert_same_rows(result, duck_connection(odd_dir).sql(reference_sql("deal_dedup_stream")), "dedup")


def test_current_deals_ignore_arrival_order(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/leasing_deals.parquet")
    a = current_deals(feed)
    b = current_deals(feed.orderBy("ingested_at", ascending=False).repartition(5))
    assert rows_of(a.collect()) == rows_of(b.collect())
