"""Choosing one snapshot out of a table of dated exports or numbered downloads.

Both choices are made inside the plan: a one-row aggregate names the chosen snapshot and
an equi-join with it (broadcast, one row) keeps that snapshot's rows. Nothing is
collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlens.config import DEFAULT_EXPORT_DATE, FINANCIAL_FILE_PATTERN
from towerlens.sources.tables import as_date


def dated_snapshot(
    df: DataFrame,
    run_date: dt.date | str,
    fallback: dt.date | str = DEFAULT_EXPORT_DATE,
    column: str = "export_date",
) -> DataFrame:
    """Rows of the export dated ``run_date``, or of ``fallback`` when that date has none."""
    run_date, fallback = as_date(run_date), as_date(fallback)
    candidates = df.where(F.col(column).isin(F.lit(run_date), F.lit(fallback)))
    chosen = candidates.agg(
        F.coalesce(F.max(F.when(F.col(column) == F.lit(run_date), F.col(column))), F.lit(fallback)).alias(column)
    )
    return candidates.join(F.broadcast(chosen), column, "left_semi").select(*df.columns)


def download_version(name: Column, pattern: str = FINANCIAL_FILE_PATTERN) -> Column:
    """Version number of a download name: 'data.xlsx' is 0, 'data (N).xlsx' is N, others null."""
    matches = name.rlike(pattern)
    number = F.regexp_extract(name, pattern, 2)
    return F.when(matches, F.when(number == F.lit(""), F.lit(0).cast("decimal(38,0)")).otherwise(number.cast("decimal(38,0)")))


def latest_snapshot(df: DataFrame, column: str = "source_file", pattern: str = FINANCIAL_FILE_PATTERN) -> DataFrame:
    """All rows of the download with the greatest version number; 'data (10)' beats 'data (9)'.

    Names that do not fit the pattern are ignored; no fitting name gives an empty result.
    """
    versioned = df.withColumn("_version", download_version(F.col(column), pattern))
    newest = versioned.agg(F.max("_version").alias("_version"))
    return versioned.join(F.broadcast(newest), "_version", "left_semi").select(*df.columns)
