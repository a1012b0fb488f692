"""Writing results: the dated report table and the radius search requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEARCH_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("site_number", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("radius", T.DoubleType()),
    ]
)

# CSV dialect of the search requests: quotes doubled inside quoted fields, outer spaces kept, and
# ``\N`` for null. Texts have their own backslashes doubled and line ends spelled out, the way database
# dumps do it, so no text looks like null and any text survives the round trip.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": r"\N",
}


def write_report(report: DataFrame, table_path: str, report_date: dt.date) -> None:
    """Write the report as the ``report_date`` partition, replacing only that partition."""
    (
        report.withColumn("report_date", F.lit(report_date))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(table_path)
    )


def read_report(spark: SparkSession, table_path: str, report_date: dt.date | None = None) -> DataFrame:
    """The report table, or one dated partition of it."""
    df = spark.read.parquet(table_path)
    if report_date is not None:
        df = df.where(F.col("report_date") == F.lit(report_date))
    return df


# Characters that a text spells out, and how.
_SPELLED: tuple[tuple[str, str], ...] = (("\\", r"\\"), ("\r", r"\r"), ("\n", r"\n"), ("\0", r"\0"))
_TEXT_COLUMNS = [f.name for f in SEARCH_REQUEST_SCHEMA if f.dataType == T.StringType()]


def _spelled_out(text: Column) -> Column:
    for character, spelled in _SPELLED:
        text = F.replace(text, F.lit(character), F.lit(spelled))
    return text


def _plain(part: Column) -> Column:
    for character, spelled in _SPELLED[1:]:
        part = F.replace(part, F.lit(spelled), F.lit(character))
    return part


def _as_written(text: Column) -> Column:
    """The text that was spelled out: its double backslashes are set apart first."""
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), _plain), "\\")


def write_search_requests(requests: DataFrame, folder: str, export_date: dt.date, mode: str = "errorifexists") -> str:
    """Write headered CSV request files into the export date's own folder; returns it."""
    path = f"{folder.rstrip('/')}/export_date={export_date.isoformat()}"
    requests.withColumns({c: _spelled_out(F.col(c)) for c in _TEXT_COLUMNS}).write.mode(mode).options(**_CSV_OPTIONS).csv(path)
    return path


def read_search_requests(spark: SparkSession, path: str) -> DataFrame:
    """The requests of one export date; files can be read in splits, as no text holds a line end."""
    written = spark.read.schema(SEARCH_REQUEST_SCHEMA).options(**_CSV_OPTIONS).csv(path)
    return written.withColumns({c: _as_written(F.col(c)) for c in _TEXT_COLUMNS})
