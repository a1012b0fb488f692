"""Reading the portfolio exports.

Every table is read as Parquet with a hidden storage-order column: the file path and
the row's index inside that file. Several rules pick "the first row in storage order";
ordering by this struct reproduces it without numbering rows, so it costs no extra job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from towerlens.config import FINANCIAL_MEASURES, SHARE_MEASURES

# Name of the hidden storage-order column: struct<file: string, row: bigint>.
ORDER_COL = "_storage_order"

# The seven exports, by table name.
SITES = "tower_sites"
LEASES = "tenant_leases"
DEALS = "leasing_deals"
DEMAND = "carrier_demand"
DECOM = "decom_projects"
FINANCIALS = "site_financials"
HRR_TOWERS = "hrr_towers"
TRACKER_DOWNLOADS = "tracker_downloads"

# Columns the rules and the report need, with their type. Other columns of the site export only pass
# through, so any may be missing.
REQUIRED_COLUMNS: dict[str, dict[str, T.DataType]] = {
    SITES: {
        "site_no": T.StringType(),
        "export_date": T.DateType(),
        "site_name": T.StringType(),
        "state_province": T.StringType(),
        "status_of_progress": T.StringType(),
        "site_cluster_name": T.StringType(),
        "display_on_web": T.StringType(),
        "date_start": T.TimestampNTZType(),
        "othvr_date": T.TimestampNTZType(),
        "latitude": T.DoubleType(),
        "longitude": T.DoubleType(),
    },
    LEASES: {
        "site_no": T.StringType(),
        "export_date": T.DateType(),
        "is_active": T.StringType(),
        "commencement_date": T.TimestampNTZType(),
        "termination_date": T.TimestampNTZType(),
    },
    DEALS: {
        "deal_id": T.LongType(),
        "site_number": T.StringType(),
        "deal_status": T.StringType(),
        "reporting_relationship": T.StringType(),
        "created_at": T.TimestampNTZType(),
        "modified_at": T.TimestampNTZType(),
        "ingested_at": T.TimestampNTZType(),
    },
    DEMAND: {
        "site_no": T.StringType(),
        "att_tlup": T.DoubleType(),
        "att_overall_need": T.StringType(),
        "tmo_tlup": T.DoubleType(),
        "tmo_overall_need": T.StringType(),
        "vzw_tlup": T.DoubleType(),
        "vzw_overall_need": T.StringType(),
    },
    DECOM: {
        "project_id": T.LongType(),
        "site_number": T.StringType(),
        "created_date": T.StringType(),
        "project_status": T.StringType(),
        "legacy_decom_status": T.StringType(),
        "property_restored_date": T.TimestampNTZType(),
    },
    FINANCIALS: {
        "source_file": T.StringType(),
        "tower_number": T.StringType(),
        "tcf_status": T.StringType(),
        **{measure: T.DoubleType() if measure in SHARE_MEASURES else T.DecimalType(18, 2) for measure in FINANCIAL_MEASURES},
    },
    HRR_TOWERS: {
        "tower_id": T.LongType(),
        "site_name": T.StringType(),
        "site_owner": T.StringType(),
        "latitude": T.DoubleType(),
        "longitude": T.DoubleType(),
    },
}


class MissingColumnsError(ValueError):
    """A table lacks a column the rules need, or holds it with the wrong type."""


def require_columns(df: DataFrame, table: str, required: dict[str, T.DataType] | None = None) -> DataFrame:
    """Fail fast, before any job runs, when required columns are absent or mistyped."""
    required = REQUIRED_COLUMNS[table] if required is None else required
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in fields]
    mistyped = [
        f"{c} is {fields[c].simpleString()}, expected {t.simpleString()}"
        for c, t in required.items()
        if c in fields and not _compatible(fields[c], t)
    ]
    if missing or mistyped:
        parts = []
        if missing:
            parts.append("missing " + ", ".join(missing))
        if mistyped:
            parts.append("; ".join(mistyped))
        raise MissingColumnsError(f"{table}: " + "; ".join(parts))
    return df


def _compatible(actual: T.DataType, expected: T.DataType) -> bool:
    if actual == expected:
        return True
    # Dates may arrive as timestamps and whole numbers in a narrower type.
    if isinstance(expected, T.TimestampNTZType) and isinstance(actual, (T.DateType, T.TimestampType)):
        return True
    if isinstance(expected, T.LongType) and isinstance(actual, (T.IntegerType, T.ShortType)):
        return True
    if isinstance(expected, T.DecimalType) and isinstance(actual, T.DecimalType):
        return True
    return False


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


# Inferred schemas by (path, modification time, size): an unchanged export is not re-inferred.
_SCHEMAS: dict[tuple[str, int, int], T.StructType] = {}


def _path_stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    status = fs.getFileStatus(p)
    if status.isFile():
        return int(status.getModificationTime()), int(status.getLen())
    # A folder's own time changes when files are added or removed; its size is the content's.
    return int(status.getModificationTime()), int(fs.getContentSummary(p).getLength())


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path is a single file, in whatever store it lies."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, reusing the schema inferred earlier for the same unchanged path."""
    stamp = _path_stamp(spark, path)
    key = (path, *stamp) if stamp else None
    if key is not None and key in _SCHEMAS:
        return spark.read.schema(_SCHEMAS[key]).parquet(path)
    df = spark.read.parquet(path)
    if key is not None:
        _SCHEMAS[key] = df.schema
    return df


def read_table(spark: SparkSession, tables_dir: str, table: str, validate: bool = True) -> DataFrame:
    """Read one export with its storage-order column; optionally validate required columns."""
    df = read_parquet(spark, table_path(tables_dir, table))
    if validate and table in REQUIRED_COLUMNS:
        require_columns(df, table)
    return with_storage_order(df)


def with_storage_order(df: DataFrame) -> DataFrame:
    """Add the storage-order struct (file path, row index within the file)."""
    return df.withColumn(ORDER_COL, F.expr("named_struct('file', _metadata.file_path, 'row', _metadata.row_index)"))


def for_export(df: DataFrame, export_date: dt.date | str, column: str = "export_date") -> DataFrame:
    """Rows of one dated export; the predicate reaches the Parquet scan."""
    return df.where(F.col(column) == F.lit(_as_date(export_date)))


def without_order(df: DataFrame) -> DataFrame:
    """Drop the hidden storage-order column before a result leaves the library."""
    return df.drop(ORDER_COL)


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO text date."""
    return _as_date(value)
