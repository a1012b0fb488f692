"""Per-site lease facts.

Every lease question of the vacancy rules (any lease? active? pending? open-ended? last
termination?) is answered by one aggregation over the lease export, grouped by site and
export. The aggregates combine on the map side, so a site with very many leases does not
pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlens.config import ACTIVE_FLAG, LOOKBACK_MONTHS
from towerlens.operators.dedup import first_per_key, nulls_last_desc
from towerlens.operators.filters import is_pending
from towerlens.sources.tables import ORDER_COL

SNAPSHOT_KEYS: tuple[str, ...] = ("export_date", "site_no")


def lease_profile(
    leases: DataFrame,
    as_of: Column | None = None,
    months: int = LOOKBACK_MONTHS,
    keys: Sequence[str] = SNAPSHOT_KEYS,
    active: str = ACTIVE_FLAG,
) -> DataFrame:
    """One row of lease facts per site (and export).

    Columns: n_leases, has_active, has_pending, has_open_ended, last_termination and
    first_listed_termination (the termination of the site's first row in storage order).
    ``as_of`` defaults to each row's export date.
    """
    as_of = F.col("export_date") if as_of is None else as_of
    aggs = [
        F.count(F.lit(1)).alias("n_leases"),
        F.coalesce(F.bool_or(F.col("is_active") == F.lit(active)), F.lit(False)).alias("has_active"),
        F.coalesce(F.bool_or(is_pending(as_of, months)), F.lit(False)).alias("has_pending"),
        F.bool_or(F.col("termination_date").isNull()).alias("has_open_ended"),
        F.max("termination_date").alias("last_termination"),
    ]
    if ORDER_COL in leases.columns:
        aggs.append(F.min_by(F.col("termination_date"), F.col(ORDER_COL)).alias("first_listed_termination"))
    else:
        aggs.append(F.lit(None).cast("timestamp_ntz").alias("first_listed_termination"))
    return leases.groupBy(*keys).agg(*aggs)


def latest_termination(leases: DataFrame, keys: Sequence[str] = ("site_no",)) -> DataFrame:
    """Each site's lease row with the greatest termination date; ties go to storage order.

    Rows without a termination date are ignored, so sites whose leases all lack one
    give no row.
    """
    dated = leases.where(F.col("termination_date").isNotNull())
    order = [*nulls_last_desc(F.col("termination_date"))]
    if ORDER_COL in leases.columns:
        order.append(F.col(ORDER_COL))
    return first_per_key(dated, list(keys), order)
