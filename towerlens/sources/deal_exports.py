"""Leasing-project downloads: one row per CSV file, with its text in ``content``.

Columns are found by header name, as downloads order them differently. What can't be read goes
to a quarantine table with the reason: whole files that lack a column, and records with a wrong
number of fields or an unreadable created date.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.config import NULL_TOKENS
from towerlens.functions.text import nullify_tokens
from towerlens.operators.decom import split_readable_dates

# Header name of each column.
HEADERS = {
    "deal_number": "Deal Number",
    "site_no": "Site Number",
    "deal_status": "Deal Status",
    "reporting_relationship": "Reporting Relationship",
    "created_date": "Created Date",
    "comments": "Comments",
}
DEAL_COLUMNS = ("file_id", "record_no", "file_name", "export_date", "deal_number", "site_no", "deal_status", "reporting_relationship", "created_at", "comments")


@F.udtf(returnType="record_no bigint, problem string, fields array<string>, " + ", ".join(f"{c} string" for c in HEADERS))
class CsvDeals:
    """A table function over one CSV file: a row for each deal record with its fields by name, or a
    single row if the file lacks a column. ``problem`` tells why a row can't be used.

    Records are handed on one by one, so a file of any length takes little more memory than its text.
    """

    def eval(self, content: str | None) -> Iterator[tuple]:
        csv.field_size_limit(1 << 31)
        records = filter(None, csv.reader(io.StringIO(content or "", newline="")))
        header = next(records, [])
        if not set(HEADERS.values()) <= set(header):
            yield (None, "a column is missing", None, *[None] * len(HEADERS))
            return
        places = [header.index(name) for name in HEADERS.values()]
        for record_no, fields in enumerate(records, 1):
            problem = None if len(fields) == len(header) else "wrong number of fields"
            yield (record_no, problem, fields, *[fields[at] if at < len(fields) else None for at in places])


def deal_records(downloads: DataFrame) -> DataFrame:
    """One row per deal record of the downloads, and one per file that lacks a column."""
    day = F.regexp_extract("file_name", "([0-9]{1,2}_[0-9]{1,2}_[0-9]{4})", 1)
    export_date = F.try_to_timestamp(day, F.lit("M_d_yyyy")).cast("date").alias("export_date")
    records = downloads.select("file_id", "file_name", "content").lateralJoin(CsvDeals(F.col("content").outer()))
    return records.select("file_id", "file_name", export_date, "record_no", "problem", "fields", *HEADERS)


def ingest_deal_exports(
    spark: SparkSession, downloads: DataFrame, out_path: str, quarantine_path: str, tokens: tuple[str, ...] = NULL_TOKENS, mode: str = "errorifexists"
) -> DataFrame:
    """Write the deals of all downloads as one table, and what can't be read to the quarantine;
    returns the deal table read back."""
    # Both writes read the same records; files are parsed once.
    records = deal_records(downloads).persist(StorageLevel.MEMORY_AND_DISK)
    readable, unreadable = split_readable_dates(records.where("problem is null"), tokens)
    dated = unreadable.withColumn("problem", F.lit("unreadable created date"))
    kept = ["file_id", "file_name", "record_no", "problem", "fields"]
    records.where("problem is not null").select(*kept).union(dated.select(*kept)).write.mode(mode).parquet(quarantine_path)
    deals = nullify_tokens(readable.select(*DEAL_COLUMNS), tokens, skip=("file_name",))
    deals.write.mode(mode).parquet(out_path)
    records.unpersist()
    return spark.read.parquet(out_path).select(*DEAL_COLUMNS)
