"""Leasing deals: current versions, open deals, per-site summaries and status flow.

The deal feed holds one row per deal version. Current state is the newest version per
deal as of a date; rows equal in (deal_id, modified_at) are re-sent copies.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.config import CARRIER_DEAL_FLAGS, CLOSED_DEAL_STATUSES
from towerlens.operators.dedup import struct_of
from towerlens.operators.filters import is_open_deal
from towerlens.operators.scan import previous_in_group
from towerlens.sources.tables import ORDER_COL

DEAL_COLUMNS: tuple[str, ...] = (
    "deal_id",
    "site_number",
    "deal_status",
    "reporting_relationship",
    "project_type",
    "created_at",
    "modified_at",
    "ingested_at",
    "comments",
)

# What summaries per site or carrier need of a deal.
COUNTED_COLUMNS: tuple[str, ...] = ("deal_id", "site_number", "deal_status", "reporting_relationship", "modified_at")

SUMMARY_COLUMNS: tuple[str, ...] = ("deals_in_progress", *[name for name, _ in CARRIER_DEAL_FLAGS])


def versions_until(deals: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Deal versions modified before the day after ``as_of`` (all versions when None)."""
    if as_of is None:
        return deals
    limit = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    return deals.where(F.col("modified_at") < limit)


def current_deals(deals: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The newest version of every deal, as of ``as_of``; copies collapse.

    ``max_by`` keeps one partial result per deal and map task before the shuffle, so
    the feed is reduced before it moves. Columns other than the hidden storage order
    are kept.
    """
    rows = versions_until(deals, as_of).drop(ORDER_COL)
    columns = rows.columns
    payload_cols = [c for c in columns if c != "deal_id"]
    latest = rows.groupBy("deal_id").agg(F.max_by(struct_of(payload_cols), F.col("modified_at")).alias("_v"))
    out = latest.select("deal_id", "_v.*")
    return out if ["deal_id", *payload_cols] == columns else out.select(*columns)


def open_deals(
    deals: DataFrame,
    as_of: dt.date | None = None,
    closed: tuple[str, ...] = CLOSED_DEAL_STATUSES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Current deals that are neither fully executed nor dead; a null status stays open.

    The newest version of a deal travels as a whole, so name the ``columns`` a caller uses
    where that spares long ones, such as the free-text comments.
    """
    kept = deals if columns is None else deals.select(*columns)
    return current_deals(kept, as_of).where(is_open_deal(F.col("deal_status"), closed))


def deal_summary(open_deal_rows: DataFrame, flags=CARRIER_DEAL_FLAGS) -> DataFrame:
    """Per site: number of open deals and, for each major carrier, whether it has one.

    Carriers match the reporting relationship exactly; 'Other' is a literal value, not a
    catch-all. Rows without a site key are dropped. The count and flags are partial
    aggregates, so a site with a large share of all deals is combined map-side.
    """
    rel = F.col("reporting_relationship")
    aggs = [F.count(F.lit(1)).alias("deals_in_progress")]
    for name, values in flags:
        aggs.append(F.coalesce(F.bool_or(rel.isin(*values)), F.lit(False)).alias(name))
    return (
        open_deal_rows.where(F.col("site_number").isNotNull())
        .groupBy(F.col("site_number").alias("site_no"))
        .agg(*aggs)
    )


# An open deal whose newest version is older than this many days counts as stale.
STALE_AFTER_DAYS = 180


def stale_deal_audit(deals: DataFrame, as_of: dt.date, stale_after_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Per carrier: open deals whose newest version, as of ``as_of``, is older than the limit.

    Columns: reporting_relationship (null a group of its own), stale_deals, sites (distinct
    non-null site keys), oldest_modified_at. Deals that stopped moving are leasing work to
    chase or close.
    """
    limit = F.lit(as_of - dt.timedelta(days=stale_after_days)).cast("timestamp_ntz")
    stale = open_deals(deals, as_of, columns=COUNTED_COLUMNS).where(F.col("modified_at") < limit)
    return stale.groupBy("reporting_relationship").agg(
        F.count(F.lit(1)).alias("stale_deals"),
        F.count_distinct("site_number").alias("sites"),
        F.min("modified_at").alias("oldest_modified_at"),
    )


def deal_status_transitions(deals: DataFrame) -> DataFrame:
    """Counts of consecutive (from_status, to_status) pairs across each deal's versions.

    Versions are ordered by modified_at within a deal; re-sent copies count once. A
    range-partitioned scan finds each previous version, so a deal with a very long history
    is spread over several tasks. The pair counts are partial aggregates.
    """
    versions = deals.select("deal_id", "modified_at", "deal_status").dropDuplicates(["deal_id", "modified_at"])
    pairs = previous_in_group(versions, "deal_id", "modified_at", "deal_status", "from_status")
    return pairs.where("has_previous").groupBy("from_status", F.col("deal_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("deal_id").alias("deals"),
    )
