"""Ingest jobs: raw exports in, conformed tables out.

Each job validates required columns before writing anything (and by default refuses to
write over an existing folder), turns exact null tokens
into nulls where the rules expect it, numbers rows in storage order (``src_ord``) and
writes a Parquet table. Rows that cannot be used are written to a quarantine table
next to it instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.config import NULL_TOKENS
from towerlens.functions.geo import usable_coordinates
from towerlens.functions.text import nullify_tokens, owner_group
from towerlens.operators.decom import split_readable_dates
from towerlens.sources.ordinals import with_positions
from towerlens.sources.snapshots import latest_snapshot
from towerlens.sources.tables import (
    DECOM,
    DEMAND,
    FINANCIALS,
    HRR_TOWERS,
    LEASES,
    ORDER_COL,
    SITES,
    read_table,
    require_columns,
)

SITE_REQUIRED = ("site_no", "status_of_progress", "site_cluster_name", "display_on_web", "date_start", "othvr_date", "latitude", "longitude")
LEASE_REQUIRED = ("site_no", "is_active", "commencement_date", "termination_date")


def _required(table: str, names) -> dict:
    from towerlens.sources.tables import REQUIRED_COLUMNS

    return {n: REQUIRED_COLUMNS[table][n] for n in names}


def conform(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS, mode: str = "errorifexists") -> DataFrame:
    """Null tokens to null in every string column, then the storage position as src_ord."""
    data_cols = [c for c in df.columns if c != ORDER_COL]
    cleaned = nullify_tokens(df.select(*data_cols, ORDER_COL), tokens, skip=(ORDER_COL,))
    return with_positions(cleaned).drop(ORDER_COL)


def by_export_date(df: DataFrame) -> DataFrame:
    """Rows brought together by export date before a partitioned write, so that not every task writes
    a file for each date. Adaptive execution splits a date that is too large for one task."""
    return df.hint("rebalance", F.col("export_date"))


def ingest_sites(spark: SparkSession, tables_dir: str, out_path: str, tokens: tuple[str, ...] = NULL_TOKENS, mode: str = "errorifexists") -> DataFrame:
    """Conformed site table, partitioned by export_date; returns the table read back."""
    raw = read_table(spark, tables_dir, SITES, validate=False)
    require_columns(raw, SITES, _required(SITES, (*SITE_REQUIRED, "export_date")))
    by_export_date(conform(raw, tokens)).write.mode(mode).partitionBy("export_date").parquet(out_path)
    back = spark.read.parquet(out_path)
    return back.select(*[c for c in raw.columns if c != ORDER_COL], "src_ord")


def ingest_leases(spark: SparkSession, tables_dir: str, out_path: str, tokens: tuple[str, ...] = NULL_TOKENS, mode: str = "errorifexists") -> DataFrame:
    """Conformed lease table, partitioned by export_date; exact repeats kept."""
    raw = read_table(spark, tables_dir, LEASES, validate=False)
    require_columns(raw, LEASES, _required(LEASES, (*LEASE_REQUIRED, "export_date")))
    by_export_date(conform(raw, tokens)).write.mode(mode).partitionBy("export_date").parquet(out_path)
    back = spark.read.parquet(out_path)
    return back.select(*[c for c in raw.columns if c != ORDER_COL], "src_ord")


def ingest_demand(spark: SparkSession, tables_dir: str, out_path: str, tokens: tuple[str, ...] = NULL_TOKENS, mode: str = "errorifexists") -> DataFrame:
    """Conformed carrier-demand table; accented text kept character for character."""
    raw = read_table(spark, tables_dir, DEMAND, validate=False)
    require_columns(raw, DEMAND, {"site_no": _required(DEMAND, ("site_no",))["site_no"]})
    conform(raw, tokens).write.mode(mode).parquet(out_path)
    return spark.read.parquet(out_path).select(*[c for c in raw.columns if c != ORDER_COL], "src_ord")


def ingest_decom(spark: SparkSession, tables_dir: str, out_path: str, quarantine_path: str, tokens: tuple[str, ...] = NULL_TOKENS, mode: str = "errorifexists") -> DataFrame:
    """Conformed decommission table with created_at parsed; unreadable dates quarantined."""
    raw = read_table(spark, tables_dir, DECOM)
    numbered = with_positions(raw).drop(ORDER_COL)
    readable, unreadable = split_readable_dates(numbered, tokens)
    unreadable.write.mode(mode).parquet(quarantine_path)
    cols = [
        "project_id",
        "site_number",
        "project_name",
        "created_date",
        "created_at",
        "project_status",
        "legacy_decom_status",
        "property_restored_date",
        "src_ord",
    ]
    readable.select(*cols).write.mode(mode).parquet(out_path)
    return spark.read.parquet(out_path).select(*cols)


def ingest_financials(spark: SparkSession, tables_dir: str, out_path: str, tokens: tuple[str, ...] = NULL_TOKENS, mode: str = "errorifexists") -> DataFrame:
    """The newest financial download as a per-site table: tower_number becomes site_no."""
    raw = read_table(spark, tables_dir, FINANCIALS)
    newest = latest_snapshot(raw)
    data_cols = [c for c in raw.columns if c != ORDER_COL]
    cleaned = nullify_tokens(newest.select(*data_cols, ORDER_COL), tokens, skip=(ORDER_COL,))
    numbered = with_positions(cleaned, subset=True).drop(ORDER_COL).withColumnRenamed("tower_number", "site_no")
    numbered.write.mode(mode).parquet(out_path)
    cols = ["site_no" if c == "tower_number" else c for c in data_cols]
    return spark.read.parquet(out_path).select(*cols, "src_ord")


def ingest_hrr_towers(spark: SparkSession, tables_dir: str, out_path: str, quarantine_path: str, mode: str = "errorifexists") -> DataFrame:
    """Conformed high-rent towers with owner_group; towers without usable coordinates quarantined."""
    raw = read_table(spark, tables_dir, HRR_TOWERS).drop(ORDER_COL)
    ok = usable_coordinates(F.col("latitude"), F.col("longitude"))
    raw.where(~ok).write.mode(mode).parquet(quarantine_path)
    cols = ["tower_id", "site_name", "site_owner", "owner_group", "latitude", "longitude"]
    raw.where(ok).withColumn("owner_group", owner_group(F.col("site_owner"))).select(*cols).write.mode(mode).parquet(out_path)
    return spark.read.parquet(out_path).select(*cols)
