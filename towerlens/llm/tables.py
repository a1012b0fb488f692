"""Reading the corpus tables, and keeping intermediate ones where every executor reaches them."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from towerlens.session import ensure_checkpoint_dir


# Where ``stored`` wrote each table of this process.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables: documents, conversations, embeddings or labels."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage, survives lost executors, and tells the optimizer how large the
    table really is, so that it broadcasts small ones by itself. The files stay until ``discard`` or
    until the checkpoint folder is cleared, as lazily evaluated results may still read them.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/towerlens-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` returned, once everything made from them is stored
    itself."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
