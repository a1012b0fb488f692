"""Picking one row per key without a per-key window.

A window partitioned by the key sends every row of a key to one task; a key holding a
third of the rows would then stall the job. These helpers use ``min_by`` and ``max_by``
aggregates instead, which combine partially on the map side before the shuffle, so a
hot key costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def struct_of(columns: Sequence[str]) -> Column:
    """struct(...) of the named columns, built as one SQL expression."""
    return F.expr("struct(" + ", ".join(quoted(c) for c in columns) + ")")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """For each key, the whole row that sorts first by ``order`` (ascending, nulls first).

    ``order`` must make rows unique within a key (end it with the storage order) for a
    deterministic result. Output columns keep their names and order.
    """
    columns = df.columns
    payload_cols = [c for c in columns if c not in keys]
    rank = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*keys).agg(F.min_by(struct_of(payload_cols), rank).alias("_picked"))
    out = picked.select(*keys, "_picked.*")
    if [*keys, *payload_cols] != columns:
        out = out.select(*columns)
    return out


def nulls_last_desc(value: Column) -> list[Column]:
    """Sort terms putting the greatest value first and nulls after every value."""
    return [value.isNull(), -_orderable(value)]


def _orderable(value: Column) -> Column:
    # Microseconds since 1970-01-01 of a date or naive timestamp, so it can be negated.
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), value.cast("timestamp_ntz"))
