"""How well the portfolio is let: month by month, and by cluster around each vacant site."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlens.config import ACTIVE_FLAG, DEFAULT_EXPORT_DATE, NULL_TOKENS
from towerlens.operators.filters import eligible_sites


def cluster_vacancy(report: DataFrame, roots: DataFrame, leases: DataFrame) -> DataFrame:
    """For each vacant site of ``report``: the other sites whose chain of cluster references ends
    at it (``roots``, of :func:`towerlens.operators.graph.cluster_roots`), how many of them have an
    active lease, and the rent those bring. The vacancy report judges a cluster by its primary site
    alone; a site that is vacant but serves a leased cluster should not be removed."""
    once = leases.where(F.col("is_active") == F.lit(ACTIVE_FLAG)).groupBy("site_no", "lease_no").agg(F.max("monthly_rent").alias("rent"))
    leased = once.groupBy("site_no").agg(F.sum("rent").alias("rent"), F.lit(1).alias("leased"))
    members = roots.where("site_no != cluster_root").join(leased, "site_no", "left").groupBy(F.col("cluster_root").alias("site_no"))
    per_cluster = members.agg(F.count(F.lit(1)).alias("members"), F.count("leased").alias("leased"), F.sum("rent").cast("decimal(28,2)").alias("members_monthly_rent"))
    zero = F.lit(0).cast("bigint")
    return report.select("site_no").join(per_cluster, "site_no", "left").select(
        "site_no",
        F.coalesce("members", zero).alias("member_sites"),
        F.coalesce("leased", zero).alias("leased_members"),
        "members_monthly_rent",
        (F.coalesce("leased", zero) == 0).alias("cluster_vacant"),
    )


def covered_days(leases: DataFrame) -> DataFrame:
    """(site_no, start, end): the unbroken runs of days that leases of a site cover, ``end`` excluded.

    Leases that start on one day are merged first, so a site's window holds at most one row for
    each day of the calendar.
    """
    by_start = leases.groupBy("site_no", "start").agg(F.max("end").alias("end"))
    in_order = Window.partitionBy("site_no").orderBy("start")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = by_start.withColumn("begins", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).withColumn("run", F.sum("begins").over(in_order))
    return runs.groupBy("site_no", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def monthly_occupancy(sites: DataFrame, leases: DataFrame, as_of: dt.date = DEFAULT_EXPORT_DATE, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """For each month's last day up to ``as_of``: how many eligible sites stood, how many of them a
    lease covered, and the rent of those leases.

    Sites and leases change the figures only in the months in which they begin and end. Those
    changes are added up by month, and running sums over the months give the figures, so no site
    or lease is repeated for every month it lasts.
    """
    standing = eligible_sites(sites, tokens).groupBy("site_no").agg(F.to_date(F.min("date_start")).alias("since")).where("since is not null")
    spans = leases.select(
        "site_no", "lease_no", "monthly_rent", F.to_date("commencement_date").alias("start"), F.coalesce(F.to_date("termination_date"), F.lit(dt.date.max)).alias("end")
    ).where("end > start")
    once = spans.dropDuplicates(["lease_no", "site_no"])
    on_site = once.join(standing, "site_no").withColumn("start", F.greatest("start", "since")).where("end > start")

    def change(rows: DataFrame, day: str, **changes: Column) -> DataFrame:
        names = ("standing", "leased", "rent", "rents")
        return rows.select(F.last_day(day).alias("month_end"), *[changes.get(n, F.lit(0)).cast("decimal(28,2)").alias(n) for n in names])

    rent, has_rent, one = F.coalesce("monthly_rent", F.lit(0)), F.col("monthly_rent").isNotNull().cast("int"), F.lit(1)
    covered = covered_days(on_site)
    changes = (
        change(standing, "since", standing=one)
        .union(change(covered, "start", leased=one))
        .union(change(covered, "end", leased=-one))
        .union(change(on_site, "start", rent=rent, rents=has_rent))
        .union(change(on_site, "end", rent=-rent, rents=-has_rent))
        .groupBy("month_end")
        .agg(*[F.sum(n).alias(n) for n in ("standing", "leased", "rent", "rents")])
    )
    last = as_of if (as_of + dt.timedelta(days=1)).day == 1 else as_of.replace(day=1) - dt.timedelta(days=1)
    first = standing.agg(F.last_day(F.min("since")).alias("first")).where(F.col("first") <= F.lit(last))
    months = first.select(F.explode(F.sequence(F.trunc("first", "month"), F.lit(last), F.expr("interval 1 month"))).alias("month")).select(F.last_day("month").alias("month_end"))
    # One row for each month of the calendar.
    so_far = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    total = {n: F.sum(F.coalesce(n, F.lit(0))).over(so_far) for n in ("standing", "leased", "rent", "rents")}
    running = months.join(changes, "month_end", "left").select("month_end", *[c.alias(n) for n, c in total.items()])
    return running.select(
        "month_end",
        F.col("standing").cast("bigint").alias("standing_sites"),
        F.col("leased").cast("bigint").alias("leased_sites"),
        F.when(F.col("rents") > 0, F.col("rent")).cast("decimal(28,2)").alias("monthly_rent"),
        (1 - F.col("leased").cast("double") / F.col("standing").cast("double")).alias("vacant_share"),
    )
