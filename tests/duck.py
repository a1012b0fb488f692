"""Running reference SQL in DuckDB and comparing results as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

from tests.conftest import TABLES


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize())
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in records)


def assert_same_rows(spark_df, duck_rel, label: str = "") -> None:
    assert spark_df.columns == duck_rel.columns, f"{label}: columns {spark_df.columns} != {duck_rel.columns}"
    got, want = rows_of(spark_df.collect()), rows_of(duck_rel.fetchall())
    extra, missing = got - want, want - got
    assert not extra and not missing, f"{label}: only in Spark {list(extra.elements())[:3]}; only in SQL {list(missing.elements())[:3]}"
