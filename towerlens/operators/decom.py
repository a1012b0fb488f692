"""Decommission projects: mixed-format dates and the latest project per site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.config import NULL_TOKENS
from towerlens.functions.dates import is_null_token, parse_mixed_timestamp, try_parse_mixed_timestamp
from towerlens.operators.dedup import first_per_key, nulls_last_desc
from towerlens.sources.tables import ORDER_COL


def with_created_at(decom: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Add created_at parsed from created_date; unreadable text fails the job."""
    return decom.withColumn("created_at", parse_mixed_timestamp("created_date", tokens))


def split_readable_dates(decom: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> tuple[DataFrame, DataFrame]:
    """(readable rows with created_at, quarantined rows whose created_date cannot be read)."""
    parsed = decom.withColumn("created_at", try_parse_mixed_timestamp("created_date"))
    blank = is_null_token("created_date", tokens)
    readable = parsed.where(blank | F.col("created_at").isNotNull()).withColumn(
        "created_at", F.when(~blank, F.col("created_at"))
    )
    unreadable = parsed.where(~blank & F.col("created_at").isNull()).drop("created_at")
    return readable, unreadable


def latest_decom(decom: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Each site's most recently created project.

    Undated projects rank below dated ones but win when alone; ties go to the first row
    in storage order. Columns: site_no, project_id, created_at, decom_status,
    decom_project_status, decom_date.
    """
    dated = with_created_at(decom, tokens)
    order = [*nulls_last_desc(F.col("created_at"))]
    if ORDER_COL in decom.columns:
        order.append(F.col(ORDER_COL))
    slim = dated.select(
        F.col("site_number").alias("site_no"),
        "project_id",
        "created_at",
        F.col("legacy_decom_status").alias("decom_status"),
        F.col("project_status").alias("decom_project_status"),
        F.col("property_restored_date").alias("decom_date"),
        *([F.col(ORDER_COL)] if ORDER_COL in decom.columns else []),
    )
    picked = first_per_key(slim, ["site_no"], order)
    return picked.drop(ORDER_COL)
