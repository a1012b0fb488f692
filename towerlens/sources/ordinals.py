"""Row positions in storage order, numbered from 0 across files taken in name order.

Positions come from the storage-order column: each file's row count (one aggregate row
per file) gives the file's offset, and a row's position is its file's offset plus its
index inside the file. The offset table has one row per input file; Spark
decides from its size how to join it. When only
some rows of the files are kept, positions are counted among those rows by a
range-partitioned scan instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerlens.sources.tables import ORDER_COL


def with_positions(df: DataFrame, name: str = "src_ord", subset: bool = False) -> DataFrame:
    """Add ``name``: the row's position in storage order among the rows of ``df``.

    Set ``subset`` when ``df`` holds only some rows of its files (after a filter); the
    positions are then counted among the kept rows by a range-partitioned scan.
    """
    if subset:
        return _positions_by_ranges(df, name)
    file_col = F.col(f"{ORDER_COL}.file")
    row_col = F.col(f"{ORDER_COL}.row")
    counts = df.groupBy(file_col.alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("bigint").alias("_offset"))
    out = df.join(offsets, file_col == F.col("_file"), "inner")
    return out.withColumn(name, F.col("_offset") + row_col.cast("bigint")).drop("_file", "_offset")


def _positions_by_ranges(df: DataFrame, name: str) -> DataFrame:
    """Positions among the kept rows: rows are range-partitioned in storage order, numbered
    inside their range, and offset by the row counts of earlier ranges (one row per range,
    broadcast). No task holds more than one range, however large a file is."""
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(ranges, F.col(ORDER_COL))
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_range = Window.partitionBy("_range").orderBy(F.col(ORDER_COL))
    numbered = ranged.withColumn("_in_range", (F.row_number().over(in_range) - 1).cast("bigint"))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("bigint").alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_range", "inner")
    return out.withColumn(name, F.col("_offset") + F.col("_in_range")).drop("_range", "_offset", "_in_range")
