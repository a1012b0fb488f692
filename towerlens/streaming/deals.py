"""Structured Streaming jobs over the deal change feed.

The feed is read as a file stream (new Parquet files are new data) and every job runs
with a checkpoint location, so a stopped job resumes where it left off. Sinks are
written per micro-batch with the batch id in the folder name and replaced when a batch
is retried, which makes each batch's output exactly-once.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from towerlens.config import CLOSED_DEAL_STATUSES
from towerlens.operators.deals import DEAL_COLUMNS, current_deals, deal_summary
from towerlens.operators.filters import is_open_deal
from towerlens.operators.scan import exclusive_running_max
from towerlens.sources.deal_log import BATCH_COL, append_batch
from towerlens.sources.tables import is_file

# A version is late when an earlier-arrived version is this much newer.
LATE_AFTER = dt.timedelta(days=31)


def read_deal_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The deal feed as a stream; ``source`` is a folder of Parquet files or one file."""
    schema = spark.read.parquet(source).schema
    path = source
    if is_file(spark, source):
        # A file stream watches a folder; a one-character class matches just this file.
        path = source[:-1] + "[" + source[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path).select(*DEAL_COLUMNS)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(stream: DataFrame, handler, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


# Current deals ----------------------------------------------------------------------


def deal_feed_stream(spark: SparkSession, stream: DataFrame, batches_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Merge the streamed feed into the current deals, batch by batch."""
    query = _start(stream, lambda batch, batch_id: append_batch(batch, batches_path, batch_id), checkpoint, once)
    if once:
        _run(query)
    return query


# Open-deal summary ------------------------------------------------------------------


def open_deal_summary_stream(
    spark: SparkSession, stream: DataFrame, versions_path: str, checkpoint: str, once: bool = True, closed: tuple[str, ...] = CLOSED_DEAL_STATUSES
) -> StreamingQuery:
    """Keep track of each site's open deals as deal versions arrive.

    Each batch writes the newest version of its deals, with only what the summary needs: the site, the
    carrier and whether the deal is open. So a batch costs as much as it has rows, however old the stream
    is. :func:`read_summary` counts the deals whose newest version over all batches is open.
    """
    versions = stream.select("deal_id", "site_number", "reporting_relationship", "modified_at", is_open_deal(F.col("deal_status"), closed).alias("is_open"))

    def write(batch: DataFrame, batch_id: int) -> None:
        current_deals(batch).write.mode("overwrite").parquet(f"{versions_path.rstrip('/')}/{BATCH_COL}={int(batch_id)}")

    query = _start(versions, write, checkpoint, once)
    if once:
        _run(query)
    return query


def read_summary(spark: SparkSession, versions_path: str) -> DataFrame:
    """Per site with open deals: their number and which major carriers have one."""
    newest = current_deals(spark.read.parquet(versions_path).drop(BATCH_COL))
    return deal_summary(newest.where("is_open"))


# Daily activity with late versions set aside ----------------------------------------


def _ntz_literal(value: dt.datetime | None):
    """A naive timestamp as a literal, built from text so no time zone is applied."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def deal_activity_stream(
    spark: SparkSession,
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    once: bool = True,
    late_after: dt.timedelta = LATE_AFTER,
    closed: tuple[str, ...] = CLOSED_DEAL_STATUSES,
) -> StreamingQuery:
    """Daily counts of deal versions per carrier; late versions go to a side output.

    Re-sent copies are dropped by the stream's own de-duplication state. A version is
    late when a version that arrived strictly earlier (smaller ingested_at) is more than
    ``late_after`` newer. The newest modified_at of earlier batches is kept per batch in
    ``progress``; within a batch an exclusive running maximum over ingested_at supplies
    the rest.
    """
    counts_path = f"{out_path.rstrip('/')}/counts"
    late_path = f"{out_path.rstrip('/')}/late"
    progress_path = f"{out_path.rstrip('/')}/progress"
    late_seconds = int(late_after.total_seconds())

    def judge(batch: DataFrame, batch_id: int) -> None:
        # One value: the newest version time of all earlier batches. The first batch has none.
        prior_max = None
        if batch_id:
            prior = spark.read.parquet(progress_path).where(F.col(BATCH_COL) < F.lit(int(batch_id)))
            prior_max = prior.agg(F.max("max_modified")).first()[0]
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        earlier = exclusive_running_max(batch, "ingested_at", "modified_at", "_before")
        judged = (
            batch.join(earlier, "ingested_at", "left")
            .withColumn("_seen_max", F.greatest(F.col("_before"), _ntz_literal(prior_max)))
            .withColumn(
                "late",
                F.coalesce(F.col("_seen_max") > F.col("modified_at") + F.expr(f"INTERVAL {late_seconds} SECONDS"), F.lit(False)),
            )
            .select(*DEAL_COLUMNS, "late")
            .checkpoint(eager=True)
        )
        batch.unpersist()
        suffix = f"{BATCH_COL}={int(batch_id)}"
        judged.where("late").drop("late").write.mode("overwrite").parquet(f"{late_path}/{suffix}")
        judged.where("NOT late").groupBy(
            F.to_date("modified_at").alias("activity_date"), "reporting_relationship"
        ).agg(
            F.count(F.lit(1)).alias("versions"),
            F.count(F.when(F.col("deal_status").isin(*closed), F.lit(1))).alias("closed"),
        ).write.mode("overwrite").parquet(f"{counts_path}/{suffix}")
        judged.agg(F.max("modified_at").alias("max_modified")).write.mode("overwrite").parquet(f"{progress_path}/{suffix}")

    deduped = stream.dropDuplicates(["deal_id", "modified_at"])
    query = _start(deduped, judge, checkpoint, once)
    if once:
        _run(query)
    return query


def read_activity(spark: SparkSession, out_path: str) -> DataFrame:
    counts = spark.read.parquet(f"{out_path.rstrip('/')}/counts")
    return counts.groupBy("activity_date", "reporting_relationship").agg(
        F.sum("versions").cast("bigint").alias("versions"), F.sum("closed").cast("bigint").alias("closed")
    )


def read_late(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path.rstrip('/')}/late").drop(BATCH_COL)


# De-duplication ---------------------------------------------------------------------


def deal_dedup_stream(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Write each deal version once: re-sent rows are dropped however late they come.

    The de-duplication keys live in the stream's state store; the Parquet file sink
    commits each batch through its own log, so a restart writes no duplicates.
    """
    deduped = stream.dropDuplicates(["deal_id", "modified_at"])
    writer = deduped.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        _run(query)
    return query
