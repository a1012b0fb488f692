"""Running maxima, ranks and predecessors in a global order, computed in parallel.

The rows are range-partitioned on the order column, each range computes its own
running maximum, and a small table of per-range maxima (one row per range) carries the
maximum of all earlier ranges into each range. No task ever holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclusive_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Per distinct ``order_col`` value: the greatest ``value_col`` among rows strictly earlier.

    Returns (order_col, out_col); out_col is null for the earliest value.
    """
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_key = df.groupBy(order_col).agg(F.max(value_col).alias("_m"))
    ranged = (
        per_key.repartitionByRange(ranges, order_col)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier_in_range = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("_m").over(earlier_in_range))
    range_max = ranged.groupBy("_range").agg(F.max("_m").alias("_range_max"))
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = range_max.select("_range", F.max("_range_max").over(earlier_ranges).alias("_carry"))
    # One row per range: a bounded broadcast.
    joined = local.join(F.broadcast(carried), "_range", "left")
    return joined.select(order_col, F.greatest(F.col("_local"), F.col("_carry")).alias(out_col))


def previous_in_group(df: DataFrame, group_col: str, order_col: str, value_col: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the row before, within the group, in ``order_col`` order.

    Also adds ``has_previous``. (group, order) must be unique. Rows are range-partitioned
    on (group, order), so a group with very many rows is spread over several ranges
    instead of one task. Inside a range a window finds each row's predecessor; the
    first row of a group in a range takes the last row of the range before, which is
    its predecessor when that row belongs to the same group (groups occupy consecutive
    ranges). That carry table has one row per range and is broadcast.
    """
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(ranges, group_col, order_col)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_range = Window.partitionBy("_range", group_col).orderBy(order_col)
    local = ranged.withColumn("_prev", F.lag(value_col).over(in_range)).withColumn(
        "_first_in_range", F.row_number().over(in_range) == 1
    )
    last = ranged.groupBy("_range").agg(
        F.max_by(F.struct(F.col(group_col).alias("_g"), F.col(value_col).alias("_v")), F.struct(group_col, order_col)).alias("_last")
    )
    # One row per range: the last row of range r is offered to range r + 1.
    carry = last.select((F.col("_range") + 1).alias("_range"), F.col("_last._g").alias("_carry_group"), F.col("_last._v").alias("_carry_value"))
    joined = local.join(F.broadcast(carry), "_range", "left")
    from_carry = F.col("_first_in_range") & F.coalesce(F.col("_carry_group") == F.col(group_col), F.lit(False))
    return joined.select(
        *df.columns,
        F.when(from_carry, F.col("_carry_value")).otherwise(F.col("_prev")).alias(out_col),
        (~F.col("_first_in_range") | from_carry).alias("has_previous"),
    )


def rank_in_group(df: DataFrame, group_col: str, value_col: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: 1 plus the rows of the same group with a greater ``value_col``; null values
    rank last, and a null group is a group of its own.

    Rows are counted per distinct value first. These counts are range-partitioned and added up
    inside each range; what earlier ranges hold of a group is carried in from one row for each
    range and group. No group is ever sorted in one task.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = F.col("_value")
    ranged = (
        df.groupBy(F.col(group_col).alias("_group"), F.col(value_col).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(ranges, F.col("_group"), value.desc_nulls_last())
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    greater = Window.partitionBy("_range", "_group").orderBy(value.desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_carry_group").orderBy("_carry_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ranged.groupBy(F.col("_range").alias("_carry_range"), F.col("_group").alias("_carry_group"))
        .agg(F.sum("_n").alias("_sum"))
        .withColumn("_carry", F.sum("_sum").over(earlier))
    )
    same_range = (F.col("_range") == F.col("_carry_range")) & F.col("_group").eqNullSafe(F.col("_carry_group"))
    before = F.coalesce(F.sum("_n").over(greater), F.lit(0))
    ranks = (
        ranged.withColumn("_before", before)
        .join(carried, same_range)
        .select("_group", "_value", (F.col("_before") + F.coalesce("_carry", F.lit(0)) + 1).alias(out_col))
    )
    same_value = F.col(group_col).eqNullSafe(F.col("_group")) & F.col(value_col).eqNullSafe(value)
    return df.join(ranks, same_value).select(*df.columns, out_col)
