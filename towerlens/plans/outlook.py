"""What past deals tell about coming ones: forecasts for sites, the outlook of open deals, and how far
the carriers' scores can be trusted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.config import CLOSED_DEAL_STATUSES, DEFAULT_EXPORT_DATE
from towerlens.operators.deals import COUNTED_COLUMNS, current_deals, open_deals, versions_until

EXECUTED_STATUS = CLOSED_DEAL_STATUSES[0]

# The forecast covers so many days. Sites are told apart by their deals of the days before, up to a
# number from which all count as busy; rates are learned from the periods that end before the forecast
# day, and small groups lean towards the mean with the weight of so many sites.
FORECAST_DAYS, HISTORY_DAYS, BUSY_DEALS, LEARNED_PERIODS, MEAN_WEIGHT = 90, 1_000, 12, 2, 20
FORECAST_DAY = dt.date(2024, 6, 15)


def deal_forecast(sites: DataFrame, deals: DataFrame, day: dt.date = FORECAST_DAY) -> DataFrame:
    """The chance that each site gets a new deal in the 90 days from ``day``, learned from how often
    sites with as many earlier deals got one in the periods before. Later versions play no part."""
    known = deals.where(F.col("modified_at") < F.lit(day).cast("timestamp_ntz")).select("deal_id", F.col("site_number").alias("site_no"), "created_at").distinct()
    starts = [day - dt.timedelta(days=FORECAST_DAYS * back) for back in range(LEARNED_PERIODS + 1)]

    def between(first: dt.date, days: int):
        begin, end = (F.lit(d).cast("timestamp_ntz") for d in (first, first + dt.timedelta(days=days)))
        return (F.col("created_at") >= begin) & (F.col("created_at") < end)

    earlier = [F.count_if(between(start - dt.timedelta(days=HISTORY_DAYS), HISTORY_DAYS)).alias(f"earlier{i}") for i, start in enumerate(starts)]
    followed = [F.count_if(between(start, FORECAST_DAYS)).alias(f"new{i}") for i, start in enumerate(starts)]
    history = sites.select("site_no").distinct().join(known.groupBy("site_no").agg(*earlier, *followed), "site_no", "left").na.fill(0)

    def group(i: int):
        return F.least(F.col(f"earlier{i}"), F.lit(BUSY_DEALS)).alias("earlier")

    periods = F.explode(F.array(*[F.struct(group(i), (F.col(f"new{i}") > 0).cast("int").alias("got")) for i in range(1, LEARNED_PERIODS + 1)])).alias("p")
    groups = history.select(periods).groupBy("p.earlier").agg(F.sum("p.got").alias("got"), F.count(F.lit(1)).alias("n"))
    # At most one row for each number of deals up to BUSY_DEALS.
    seen = {row["earlier"]: (row["got"], row["n"]) for row in groups.collect()}
    mean = sum(got for got, _ in seen.values()) / max(sum(n for _, n in seen.values()), 1)
    rates = [(got + MEAN_WEIGHT * mean) / (n + MEAN_WEIGHT) for got, n in (seen.get(i, (0, 0)) for i in range(BUSY_DEALS + 1))]
    probability = F.get(F.array(*map(F.lit, rates)), F.col("earlier").cast("int"))
    return history.select("site_no", group(0)).select("site_no", probability.alias("deal_probability"))


def deal_outlook(report: DataFrame, deals: DataFrame, as_of: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """For each open deal on a vacant site of ``report``: how the same carrier's past deals that went
    through the same stage ended, and how long the executed ones took from there.

    Past deals are summed up by carrier and stage before they meet the open ones.
    """
    versions = versions_until(deals.select(*COUNTED_COLUMNS), as_of)
    ended = current_deals(versions).where(F.col("deal_status").isin(*CLOSED_DEAL_STATUSES))
    ended = ended.select("deal_id", "reporting_relationship", (F.col("deal_status") == EXECUTED_STATUS).alias("executed"), F.col("modified_at").alias("ended_at"))
    reached = versions.groupBy("deal_id", "deal_status").agg(F.min("modified_at").alias("reached_at"))
    days = F.timestamp_diff("MICROSECOND", F.col("reached_at"), F.col("ended_at")) / 86_400_000_000
    past = reached.join(ended, "deal_id").groupBy(F.col("deal_status").alias("stage"), F.col("reporting_relationship").alias("carrier")).agg(
        F.count(F.lit(1)).alias("past_deals"), F.avg(F.col("executed").cast("int")).alias("executed_share"), F.avg(F.when(F.col("executed"), days)).alias("mean_days_to_execution")
    )
    waiting = open_deals(versions).withColumnRenamed("site_number", "site_no").join(report.select("site_no").distinct(), "site_no", "left_semi")
    alike = F.col("deal_status").eqNullSafe(F.col("stage")) & F.col("reporting_relationship").eqNullSafe(F.col("carrier"))
    return waiting.join(past, alike, "left").select(
        "deal_id",
        "site_no",
        "deal_status",
        "reporting_relationship",
        F.coalesce("past_deals", F.lit(0).cast("bigint")).alias("past_deals"),
        "executed_share",
        "mean_days_to_execution",
    )


# Carriers of the pre-screening list: name, score column, and their names in the deal feed.
SCORED_CARRIERS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("AT&T", "att_tlup", ("AT&T",)),
    ("T-Mobile", "tmo_tlup", ("T-Mobile", "Sprint")),
    ("Verizon", "vzw_tlup", ("Verizon Wireless",)),
)
SCORES_SINCE = dt.date(2024, 5, 1)


def demand_score_check(first_demand: DataFrame, deals: DataFrame, since: dt.date = SCORES_SINCE, as_of: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Per carrier and tenth of its score: how many sites got a deal of that carrier since the scores
    were made, open or closed. ``first_demand`` has one row for each site."""
    entries = F.array(*[F.struct(F.lit(name).alias("carrier"), F.col(score).cast("double").alias("score")) for name, score, _ in SCORED_CARRIERS])
    # Counting the tenths that a score reaches is exact at their edges; a score of 1 reaches nine.
    tenths = F.size(F.filter(F.array(*[F.lit(k / 10) for k in range(1, 10)]), lambda edge: F.col("s.score") >= edge))
    scores = first_demand.select("site_no", F.explode(entries).alias("s")).select("site_no", "s.carrier", F.when(F.col("s.score").between(0.0, 1.0), tenths).alias("score_band"))

    carrier = F.lit(None).cast("string")
    for name, _, relationships in SCORED_CARRIERS:
        carrier = F.when(F.col("reporting_relationship").isin(*relationships), F.lit(name)).otherwise(carrier)
    current = current_deals(deals.select(*COUNTED_COLUMNS, "created_at"), as_of)
    day_after = as_of + dt.timedelta(days=1)
    new = current.where((F.col("created_at") >= F.lit(since).cast("timestamp_ntz")) & (F.col("created_at") < F.lit(day_after).cast("timestamp_ntz")))
    executed = F.coalesce(F.col("deal_status") == EXECUTED_STATUS, F.lit(False))
    per_site = new.groupBy(F.col("site_number").alias("site_no"), carrier.alias("carrier")).agg(F.bool_or(executed).alias("executed"))
    return (
        scores.join(per_site, ["site_no", "carrier"], "left")
        .groupBy("carrier", "score_band")
        .agg(F.count(F.lit(1)).alias("sites"), F.count("executed").alias("sites_with_deal"), F.count_if("executed").alias("sites_executed"))
        .withColumn("deal_share", F.col("sites_with_deal") / F.col("sites"))
    )
