"""Approximate statistics: sketches that stay small however large the input grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_vacancy_days_quantiles(vacancies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per vacancy status: exact row count, approximate median and 90th percentile of vacancy_days.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error is at most
    rows / accuracy.
    """
    q = F.percentile_approx("vacancy_days", [0.5, 0.9], accuracy)
    return vacancies.groupBy("vacancy_status").agg(F.count(F.lit(1)).alias("sites"), q.alias("_q")).select(
        "vacancy_status",
        "sites",
        F.col("_q")[0].cast("bigint").alias("p50_days"),
        F.col("_q")[1].cast("bigint").alias("p90_days"),
    )


def approx_distinct_deal_sites(deals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (creation month, carrier): exact distinct deals and approximate distinct sites.

    Sites come from a HyperLogLog++ sketch with relative standard deviation ``rsd`` and
    never exceed the deal count. Deals are counted apart from the sketches: an exact distinct
    count groups by deal first, and in the same aggregate each deal would carry a sketch.
    """
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    grouped = deals.groupBy(month, "reporting_relationship")
    counted = grouped.agg(F.count_distinct("deal_id").alias("deals")).alias("counted")
    sketched = grouped.agg(F.approx_count_distinct("site_number", rsd).alias("_sites")).alias("sketched")
    same_group = F.expr("counted.month <=> sketched.month AND counted.reporting_relationship <=> sketched.reporting_relationship")
    return counted.join(sketched, same_group).select("counted.month", "counted.reporting_relationship", "deals", F.least("_sites", "deals").alias("sites"))
