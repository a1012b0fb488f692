"""Plans for leasing teams: why a site isn't vacant, which sites will be, how long re-leasing
took, and which carriers near a vacant site could move to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerlens.config import ACTIVE_FLAG, DEFAULT_EXPORT_DATE, LOOKBACK_MONTHS, NULL_TOKENS, SEARCH_RADIUS_MILES
from towerlens.functions.dates import after_cutoff, is_null_token
from towerlens.functions.text import owner_group
from towerlens.operators.filters import eligible_sites, is_eligible, is_unmarketable
from towerlens.operators.leases import lease_profile
from towerlens.operators.proximity import radius_join
from towerlens.sources.tables import ORDER_COL

# Reasons for which a site isn't on the vacancy report.
REASONS: tuple[str, ...] = (
    "not_eligible",
    "active_lease",
    "pending_lease",
    "recent_with_lease",
    "unmarketable",
    "recently_stacked",
    "open_ended_lease",
    "no_start_date",
)


def vacancy_exclusions(
    sites: DataFrame, leases: DataFrame, as_of: dt.date = DEFAULT_EXPORT_DATE, months: int = LOOKBACK_MONTHS, tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """One row per site of an export: whether it is on the vacancy report, and every reason
    that keeps it off. Rules on site rows look at eligible rows only; each reason is judged by
    itself, so several may hold."""
    eligible = is_eligible(sites, tokens)

    def any_eligible(condition):
        return F.bool_or(eligible & condition)

    # The eligible row that the report keeps: of unknown status first, then the first listed.
    rank = F.when(eligible, F.struct((~is_null_token("status_of_progress", tokens)).alias("known"), F.col(ORDER_COL).alias("place")))
    facts = sites.groupBy("site_no").agg(
        (~F.bool_or(eligible)).alias("not_eligible"),
        any_eligible(after_cutoff(F.col("date_start"), F.lit(as_of), months)).alias("recent"),
        any_eligible(is_unmarketable(F.col("display_on_web"))).alias("unmarketable"),
        any_eligible(after_cutoff(F.col("othvr_date"), F.lit(as_of), months)).alias("recently_stacked"),
        F.min_by(F.col("date_start").isNull(), rank).alias("no_start_date"),
    )
    joined = facts.join(lease_profile(leases, F.lit(as_of), months, ("site_no",)), "site_no", "left")
    flags = joined.select(
        "site_no",
        "not_eligible",
        F.coalesce("has_active", F.lit(False)).alias("active_lease"),
        F.coalesce("has_pending", F.lit(False)).alias("pending_lease"),
        (F.col("recent") & F.col("n_leases").isNotNull()).alias("recent_with_lease"),
        "unmarketable",
        "recently_stacked",
        F.coalesce("has_open_ended", F.lit(False)).alias("open_ended_lease"),
        F.coalesce("no_start_date", F.lit(False)).alias("no_start_date"),
    )
    return flags.select("site_no", (~F.expr(" OR ".join(REASONS))).alias("on_report"), *REASONS)


def upcoming_vacancies(
    sites: DataFrame, leases: DataFrame, as_of: dt.date = DEFAULT_EXPORT_DATE, months: int = LOOKBACK_MONTHS, tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """Leased eligible sites whose last lease ends within the next ``months`` months, with the
    monthly rent of their active leases. A lease without an end keeps its site off the list.

    Copies of a lease are merged first, which also spreads a site with very many leases.
    """
    active = F.coalesce(F.col("is_active") == F.lit(ACTIVE_FLAG), F.lit(False))
    once = leases.groupBy("site_no", "lease_no").agg(
        F.bool_or(active).alias("active"),
        F.max(F.when(active, F.col("monthly_rent"))).alias("rent"),
        F.bool_or(F.col("termination_date").isNull()).alias("open_ended"),
        F.max("termination_date").alias("ends"),
    )
    per_site = once.groupBy("site_no").agg(
        F.to_date(F.max("ends")).alias("vacant_from"),
        F.count_if("active").alias("active_leases"),
        F.sum("rent").cast("decimal(28,2)").alias("monthly_rent_at_risk"),
        F.bool_or("open_ended").alias("open_ended"),
    )
    day = F.lit(as_of)
    ending = per_site.where(~F.col("open_ended") & (F.col("active_leases") > 0) & (F.col("vacant_from") > day) & (F.col("vacant_from") <= F.add_months(day, months)))
    return ending.join(eligible_sites(sites, tokens).select("site_no"), "site_no", "left_semi").select(
        "site_no", "vacant_from", F.datediff("vacant_from", day).cast("bigint").alias("days_left"), "active_leases", "monthly_rent_at_risk"
    )


def vacancy_periods(leases: DataFrame) -> DataFrame:
    """Past gaps between tenants: runs of days that no lease of a site covers, between days that
    some lease covers. A lease covers the days from its start up to the day before its end.

    Leases that start on one day are merged first, so a site's window holds at most one row for
    each day of the calendar, however many leases it has.
    """
    covered = leases.select(
        "site_no", F.to_date("commencement_date").alias("start"), F.coalesce(F.to_date("termination_date"), F.lit(dt.date.max)).alias("end")
    ).where("end > start")
    by_start = covered.groupBy("site_no", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("site_no").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    gaps = by_start.withColumn("vacant_from", F.max("end").over(earlier)).where("start > vacant_from")
    return gaps.select("site_no", "vacant_from", F.col("start").alias("leased_again"), F.datediff("start", "vacant_from").cast("bigint").alias("vacant_days"))


def relocation_leads(report: DataFrame, towers: DataFrame, radius_miles: float = SEARCH_RADIUS_MILES, tie_decimals: int = 9) -> DataFrame:
    """For each tower near a vacant site of ``report`` (site_no, latitude, longitude): the nearest
    one and how many there are. Near-equal distances go to the smallest site_no."""
    pairs = radius_join(report.select("site_no", "latitude", "longitude"), towers, radius_miles)
    order = F.struct(F.round("distance_miles", tie_decimals), "site_no")
    nearest = pairs.groupBy("tower_id").agg(
        F.min_by(F.struct(F.col("site_name").alias("tower_name"), owner_group(F.col("site_owner")).alias("owner_group"), "site_no", "distance_miles"), order).alias("lead"),
        F.count(F.lit(1)).alias("vacant_sites_near"),
    )
    return nearest.select("tower_id", "lead.*", "vacant_sites_near")
