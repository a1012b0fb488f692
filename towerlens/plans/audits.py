"""Data-quality audits of the raw exports.

The vacancy rules match text exactly, so repeated rows, near-miss flags and untidy keys
change results silently. These audits count them so a data team can see them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlens.config import ACTIVE_FLAG, BUILT_STATUS, INACTIVE_FLAG, WEB_LISTED
from towerlens.functions.text import normalized_flag, tidy_key
from towerlens.sources.tables import LEASES, ORDER_COL, SITES

# Feeds whose site key should name a known site: table -> key column.
FEED_KEYS: tuple[tuple[str, str], ...] = (
    ("tenant_leases", "site_no"),
    ("leasing_deals", "site_number"),
    ("carrier_demand", "site_no"),
    ("decom_projects", "site_number"),
    ("site_financials", "tower_number"),
)


def duplicate_site_audit(sites: DataFrame) -> DataFrame:
    """(export_date, site_no) listed on several rows, with the number of distinct rows among them."""
    data_cols = [c for c in sites.columns if c != ORDER_COL]
    keys = ["export_date", "site_no"]
    repeated = sites.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)
    rows = sites.select(*data_cols).join(repeated, keys, "left_semi")
    others = [c for c in data_cols if c not in keys]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*[F.col(c) for c in others])).alias("distinct_rows"),
    )


def orphan_reference_audit(sites: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value) of feed keys matching no site, with the row count and whether
    the tidied key (trimmed, upper-cased) would match."""
    keys = [feeds[table].select(F.lit(table).alias("table_name"), F.col(key).alias("key_value")) for table, key in FEED_KEYS if table in feeds]
    # Keys of all feeds are counted together before they meet the sites, so a key with a large
    # share of a feed reaches the joins as one row.
    counts = reduce(DataFrame.union, keys).where(F.col("key_value").isNotNull()).groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("rows"))
    known = sites.select(F.col("site_no").alias("_known")).distinct()
    orphans = counts.join(known, F.col("key_value") == F.col("_known"), "left_anti")
    return orphans.join(known, tidy_key(F.col("key_value")) == F.col("_known"), "left").select(
        "table_name", "key_value", "rows", F.col("_known").isNotNull().alias("tidy_match")
    )


def _near(text: Column, exact: str) -> Column:
    """Text that is not exactly ``exact`` but would be after trimming and lower-casing."""
    return ~text.eqNullSafe(F.lit(exact)) & (normalized_flag(text) == F.lit(exact.lower()))


def validate_exports(sites: DataFrame, leases: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows each export holds that the exact-match rules would silently mishandle: one row for
    each check, even when its count is 0.

    Every table is read once. Its rows are counted per key, together with those of all other
    tables, so that one aggregate finds both repeated sites and keys without a site. Leases look
    for a site of their own export, the other feeds for one of any export.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    no_coordinates = lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0))
    site_flags = {
        "near_built_status": _near(F.col("status_of_progress"), BUILT_STATUS),
        "near_yes_web_flag": _near(F.col("display_on_web"), WEB_LISTED),
        "missing_coordinates": no_coordinates,
    }
    nonstandard = ~F.coalesce(F.col("is_active").isin(ACTIVE_FLAG, INACTIVE_FLAG), F.lit(False))
    # A row: table, whether its key is looked up in one export, that export, the key, and flags of the row.
    # A site stands for its own export and once more for any.
    no_date = F.lit(None).cast("date")
    no_flags = [F.lit(False).alias(name) for name in site_flags]
    of_site = sites.select(F.explode(F.array(F.lit(True), F.lit(False))).alias("dated"), "export_date", F.col("site_no").alias("key"), *[c.alias(n) for n, c in site_flags.items()])
    rows = [
        of_site.select(
            F.lit(SITES).alias("table"), "dated", F.when(F.col("dated"), F.col("export_date")).alias("export_date"), "key", *site_flags, F.lit(False).alias("nonstandard_active_flag")
        ),
        leases.select(F.lit(LEASES), F.lit(True), "export_date", "site_no", *no_flags, nonstandard),
    ]
    others = [(table, key) for table, key in FEED_KEYS if table != LEASES and table in feeds]
    rows += [feeds[table].select(F.lit(table), F.lit(False), no_date, key, *no_flags, F.lit(False)) for table, key in others]
    flags = [*site_flags, "nonstandard_active_flag"]
    tables = [SITES, LEASES, *[table for table, _ in others]]
    per_key = reduce(DataFrame.union, rows).groupBy("dated", "export_date", "key").agg(
        *[F.count_if(F.col("table") == table).alias(table) for table in tables], *[F.count_if(flag).alias(flag) for flag in flags]
    )
    dated, listed = F.col("dated"), F.col(SITES)
    without_site = F.col("key").isNull() | (dated & F.col("export_date").isNull()) | (listed == 0)
    checks = [(SITES, "duplicate_site_rows", F.when(dated & (listed > 1), listed))]
    checks += [(SITES, flag, F.when(dated, F.col(flag))) for flag in site_flags]
    checks += [(LEASES, "nonstandard_active_flag", F.col("nonstandard_active_flag"))]
    checks += [(table, "unknown_site", F.when(without_site, F.col(table))) for table in tables[1:]]
    totals = per_key.agg(*[F.coalesce(F.sum(count), F.lit(0)).alias(f"c{i}") for i, (_, _, count) in enumerate(checks)])
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col(f"c{i}").alias("bad_rows")) for i, (table, check, _) in enumerate(checks)]
    return totals.select(F.inline(F.array(*entries)))
