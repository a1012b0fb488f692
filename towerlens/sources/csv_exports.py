"""Headered CSV exports: read as text, null tokens to null, then cast to the table's types.

Some upstream systems deliver exports as CSV downloads, sometimes in a Latin-1 code
page. Every field is read as text so that a null token such as 'N/A' can become null
before typing; the cast then fails the job on a value that is not of its column's type
instead of silently nulling it. Storage order is kept as (file, split start, position
in the split), which orders rows exactly as they appear in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from towerlens.config import NULL_TOKENS
from towerlens.sources.tables import ORDER_COL

# RFC 4180 style: quotes doubled inside quoted fields, fields may span lines.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    encoding: str = "UTF-8",
    tokens: tuple[str, ...] = NULL_TOKENS,
) -> DataFrame:
    """Read a headered CSV export into ``schema``, with the hidden storage-order column."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .options(**CSV_OPTIONS, encoding=encoding)
        .csv(path)
    )
    ordered = raw.withColumn(
        ORDER_COL,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
        ),
    )
    typed = []
    for f in schema.fields:
        text = F.col(f.name)
        value = F.when(~text.isin(*tokens), text)
        typed.append((value if isinstance(f.dataType, T.StringType) else value.cast(f.dataType)).alias(f.name))
    return ordered.select(*typed, ORDER_COL)
