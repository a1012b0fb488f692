"""Properties: the grid join equals a brute-force comparison, results do not depend on
partitioning, and the plans keep their intended shape."""

from __future__ import annotations

import math
import random

import pytest

from tests.duck import rows_of
from hypothesis import given, settings
from hypothesis import strategies as st

from towerlens import jobs
from towerlens.config import EARTH_RADIUS_MILES
from towerlens.functions.dates import vacancy_months, vacancy_years
from towerlens.operators.proximity import radius_join
from towerlens.plans.vacancy import vacancy_list
from towerlens.sources.tables import for_export, read_table


def haversine(lat1, lon1, lat2, lon2, r=EARTH_RADIUS_MILES):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, max(0.0, a))))


def _points(rng, centers, n, spread):
    out = []
    for i in range(n):
        lat, lon = centers[i % len(centers)]
        plat = max(-90.0, min(90.0, lat + rng.uniform(-spread, spread)))
        plon = lon + rng.uniform(-spread, spread) * 3
        plon = ((plon + 180.0) % 360.0) - 180.0
        out.append((plat, plon))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("radius", [0.5, 3.0])
def test_radius_join_equals_brute_force(spark, seed, radius):
    rng = random.Random(seed)
    # Clusters at the equator, mid and high latitudes, across the 180th meridian and near a pole.
    centers = [(0.0, 10.0), (45.0, -75.0), (70.0, 20.0), (-33.0, 179.99), (89.995, 0.0)]
    sites = [(f"S{i}", lat, lon) for i, (lat, lon) in enumerate(_points(rng, centers, 250, 0.02))]
    towers = [(i, f"owner {i % 3}", f"T{i}", lat, lon) for i, (lat, lon) in enumerate(_points(rng, centers, 400, 0.02))]
    sdf = spark.createDataFrame(sites, "site_no string, latitude double, longitude double")
    tdf = spark.createDataFrame(towers, "tower_id bigint, site_owner string, site_name string, latitude double, longitude double")
    got = {(r.site_no, r.tower_id): r.distance_miles for r in radius_join(sdf, tdf, radius).collect()}
    want = {}
    for s, slat, slon in sites:
        for t, _, _, tlat, tlon in towers:
            d = haversine(slat, slon, tlat, tlon)
            if d <= radius:
                want[(s, t)] = d
    # Pairs within 1e-9 mile of the radius may fall either way.
    edge = {k for k, d in {**got, **want}.items() if abs(d - radius) < 1e-9}
    assert set(got) - edge == set(want) - edge
    for k in set(got) & set(want):
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_any_angles_meet_as_on_a_globe(spark):
    rng = random.Random(9)
    # Beyond 180 degrees, over the poles and several times round the earth.
    centers = [(10.0, 180.0), (10.0, -180.0), (10.0, 540.0), (90.0, 30.0), (90.0, 210.0), (-90.001, -5.0), (170.0, 0.0), (370.0, 0.0)]
    points = [(lat + rng.uniform(-0.004, 0.004), lon + rng.uniform(-0.004, 0.004)) for lat, lon in centers for _ in range(12)]
    odd = [(None, 1.0), (1.0, None), (math.nan, 1.0), (1.0, math.inf), (-math.inf, 1.0)]
    sites = [(f"S{i}", *p) for i, p in enumerate([*points[::2], *odd])]
    towers = [(i, None, None, *p) for i, p in enumerate([*points[1::2], *odd])]
    sdf = spark.createDataFrame(sites, "site_no string, latitude double, longitude double")
    tdf = spark.createDataFrame(towers, "tower_id bigint, site_owner string, site_name string, latitude double, longitude double")
    got = {(r.site_no, r.tower_id) for r in radius_join(sdf, tdf, 0.5).collect()}
    want = {(s[0], t[0]) for s in sites[: -len(odd)] for t in towers[: -len(odd)] if haversine(s[1], s[2], t[3], t[4]) <= 0.5}
    assert got == want and len(want) > 300


@pytest.mark.parametrize("crowd", [1, 90])
def test_radius_join_splits_crowded_cells(spark, crowd):
    rng = random.Random(7)
    towers = [(i, "ATT HRR", f"T{i}", 40.0 + rng.uniform(0, 0.001), -90.0 + rng.uniform(0, 0.001)) for i in range(300)]
    sites = [*((f"A{i}", 40.0005, -89.9995) for i in range(crowd)), ("B", 41.0, -90.0)]
    sdf = spark.createDataFrame(sites, "site_no string, latitude double, longitude double")
    tdf = spark.createDataFrame(towers, "tower_id bigint, site_owner string, site_name string, latitude double, longitude double")
    split = radius_join(sdf, tdf, 0.5, block_rows=16)
    plain = radius_join(sdf, tdf, 0.5)
    assert sorted(split.select("site_no", "tower_id").collect()) == sorted(plain.select("site_no", "tower_id").collect())
    assert split.count() == 300 * crowd


@given(st.integers(min_value=-100_000, max_value=100_000))
@settings(max_examples=60, deadline=None)
def test_duration_units_truncate_toward_zero(spark, days):
    from pyspark.sql import functions as F

    row = spark.range(1).select(
        vacancy_months(F.lit(days)).alias("m"), vacancy_years(F.lit(days)).alias("y")
    ).collect()[0]
    assert row.m == int(days / 30) and row.y == int(days / 365)


def test_vacancy_list_does_not_depend_on_partitioning(spark, odd_dir):
    sites = for_export(read_table(spark, odd_dir, "tower_sites"), "2024-09-13")
    leases = for_export(read_table(spark, odd_dir, "tenant_leases"), "2024-09-13")
    base = vacancy_list(sites, leases, None)
    shuffled = vacancy_list(sites.repartition(7), leases.repartition(3, "lease_no"), None)
    assert rows_of(base.collect()) == rows_of(shuffled.collect())


def test_report_has_one_row_per_site_and_keeps_vacancy_keys(spark, odd_dir):
    report = jobs.vacancy_report_job(spark, odd_dir)
    keys = [r.site_no for r in report.collect()]
    assert len(keys) == len(set(keys)) and keys == sorted(keys)
    dated = jobs.require_start_date_job(spark, odd_dir)
    assert set(keys) == {r.site_no for r in dated.collect()}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_join_reads_each_table_once(spark, small_dir):
    plan = _plan(jobs.radius_join_job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("FileScan parquet") == 2


def test_report_runs_without_python_and_pushes_the_export_filter(spark, small_dir):
    from towerlens.plans.report import vacancy_report
    from towerlens.jobs import load_exports

    df = vacancy_report(load_exports(spark, small_dir), __import__("datetime").date(2024, 9, 13))
    plan = _plan(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(export_date), EqualTo(export_date," in plan
