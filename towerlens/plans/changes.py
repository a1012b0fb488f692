"""What changed between two runs or two exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from towerlens.config import CHANGE_GONE, CHANGE_NEW
from towerlens.operators.dedup import first_per_key
from towerlens.sources.tables import ORDER_COL

# Site attributes compared between two site exports, in report order.
COMPARED_SITE_COLUMNS: tuple[str, ...] = (
    "status_of_progress",
    "site_cluster_name",
    "display_on_web",
    "date_start",
    "othvr_date",
)

# Lease attributes whose difference makes a lease 'changed'.
COMPARED_LEASE_COLUMNS: tuple[str, ...] = ("is_active", "commencement_date", "termination_date")


def vacancy_changes(vacancies: DataFrame, previous_date: dt.date, current_date: dt.date, date_col: str = "export_date") -> DataFrame:
    """(site_no, change): 'New naked site' for rows of the current date whose site was not vacant
    before, 'No longer naked' for rows of the previous date whose site is no longer vacant.

    ``vacancies`` holds both dates. Sites in both give no row, even if their attributes
    changed. Rows are counted per site on the map side, so nothing is joined.
    """
    of_date = [F.count(F.when(F.col(date_col) == F.lit(day), 1)) for day in (previous_date, current_date)]
    counted = vacancies.groupBy("site_no").agg(of_date[0].alias("_before"), of_date[1].alias("_now"))
    change = F.when(F.col("_before") == 0, F.lit(CHANGE_NEW)).otherwise(F.lit(CHANGE_GONE))
    one_sided = counted.where("(_before = 0) != (_now = 0)")
    return one_sided.select("site_no", change.alias("change"), F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_before") + F.col("_now")))).drop("col")


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def site_attribute_changes(
    previous_sites: DataFrame,
    current_sites: DataFrame,
    columns: Sequence[str] = COMPARED_SITE_COLUMNS,
    key: str = "site_no",
) -> DataFrame:
    """(site_no, column_name, old_value, new_value) for attributes that differ between two
    exports, comparing each site's first row in storage order; null equals null."""

    def first(df: DataFrame) -> DataFrame:
        slim = df.select(key, *columns, *([ORDER_COL] if ORDER_COL in df.columns else []))
        order = [F.col(ORDER_COL)] if ORDER_COL in df.columns else [F.lit(0)]
        return first_per_key(slim, [key], order).drop(ORDER_COL)

    old, new = first(previous_sites), first(current_sites)
    types = {f.name: f.dataType for f in previous_sites.schema.fields}
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in columns])
    n = new.select(key, *[F.col(c).alias(f"n_{c}") for c in columns])
    both = o.join(n, key, "inner")
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _as_text(F.col(f"o_{c}"), types[c]).alias("old_value"),
                _as_text(F.col(f"n_{c}"), types[c]).alias("new_value"),
                (~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))).alias("differs"),
            )
            for c in columns
        ]
    )
    return (
        both.select(key, F.explode(entries).alias("e"))
        .where("e.differs")
        .select(key, "e.column_name", "e.old_value", "e.new_value")
    )


def lease_changes(
    previous_leases: DataFrame,
    current_leases: DataFrame,
    columns: Sequence[str] = COMPARED_LEASE_COLUMNS,
) -> DataFrame:
    """Leases added, removed or changed between two exports, one row per lease_no.

    Rows equal in lease_no within one export are copies and count once.
    """
    keep = ["lease_no", "site_no", *columns]
    old = previous_leases.select(*keep).dropDuplicates(["lease_no"])
    new = current_leases.select(*keep).dropDuplicates(["lease_no"])
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in keep]).withColumn("_o", F.lit(True))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in keep]).withColumn("_n", F.lit(True))
    both = o.join(n, o["o_lease_no"] == n["n_lease_no"], "full_outer")
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return both.select(
        F.coalesce(F.col("n_lease_no"), F.col("o_lease_no")).alias("lease_no"),
        F.when(F.col("_n"), F.col("n_site_no")).otherwise(F.col("o_site_no")).alias("site_no"),
        change.alias("change"),
        F.col("o_is_active").alias("old_is_active"),
        F.col("n_is_active").alias("new_is_active"),
    ).where(F.col("change").isNotNull())
