"""The current deals, merged from batches of the deal feed.

Each batch is reduced to the newest version per deal and written to a folder of its own,
``batch=<id>``, in place of any earlier attempt. The current deals are the newest version of each deal
over all batches. So an older version that arrives after a newer one never wins, whatever the order of
the batches, and running a batch again changes nothing.

``write_current`` saves them as an ordinary table, which readers use and which may start a new series of
batches once the old one has become long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.operators.deals import DEAL_COLUMNS, current_deals

BATCH_COL = "batch"


def append_batch(versions: DataFrame, batches_path: str, batch_id: int) -> None:
    """Write the newest version of each deal of a batch as ``batch=<id>``."""
    reduced = current_deals(versions).select(*DEAL_COLUMNS)
    reduced.write.mode("overwrite").parquet(f"{batches_path.rstrip('/')}/{BATCH_COL}={int(batch_id)}")


def read_current(spark: SparkSession, batches_path: str, upto_batch: int | None = None) -> DataFrame:
    """The newest version of each deal over the batches, or over those up to an id."""
    batches = spark.read.parquet(batches_path)
    if upto_batch is not None:
        batches = batches.where(F.col(BATCH_COL) <= F.lit(int(upto_batch)))
    return current_deals(batches.drop(BATCH_COL)).select(*DEAL_COLUMNS)


def write_current(current: DataFrame, table_path: str) -> DataFrame:
    """Save the current deals as a table in a folder not used before; returns it read back."""
    current.write.mode("errorifexists").parquet(table_path)
    return current.sparkSession.read.parquet(table_path)


def merge_deal_updates(spark: SparkSession, updates: DataFrame, batches_path: str, batch_id: int, table_path: str) -> DataFrame:
    """Merge a batch of deal versions into the current deals and save them, as of that batch, as a
    table of their own. Batches may come in any order, and earlier tables stay as they are."""
    append_batch(updates, batches_path, batch_id)
    return write_current(read_current(spark, batches_path, upto_batch=batch_id), table_path)
