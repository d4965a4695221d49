"""Structured Streaming jobs over landing registry rows and landed extract files.

All jobs keep their progress in a checkpoint folder and write through
``foreachBatch`` (or the exactly-once file sink) into tables keyed so that a
replayed micro-batch rewrites the same rows: restarting from the checkpoint
neither loses nor double-counts rows.

* Counts are streaming aggregations in ``update`` mode. Their state holds
  one row per group (release and month, or release and sponsor), and each
  batch upserts the groups it changed into a bucketed result table.
* De-duplication keeps a 256-bit hash of each distinct row in the state
  store. There is no watermark, because a copy may arrive arbitrarily late;
  state therefore grows with the number of distinct rows (about 100 bytes
  each), spread over the shuffle partitions.
* The current-version table is upserted per batch; versions make the result
  independent of arrival order, so late rows of an older release never
  replace a newer one.
* Landed lines are kept by file as they arrive. Each batch parses again all
  lines of the files it brings lines of, so a file may arrive in parts, its
  header last, and a line that is sent again replaces itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialscope.functions.text import month_number, month_prefix
from trialscope.operators.versions import DEFAULT_BUCKETS, read_table_or_empty, upsert
from trialscope.plans.current import release_candidates, upsert_current
from trialscope.schema import TRIALS_COLUMNS


def _start(stream: DataFrame, checkpoint: str, handler=None, trigger: dict | None = None,
           output_mode: str = "update", sink_path: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if handler is not None:
        return writer.foreachBatch(handler).start()
    return writer.format("parquet").start(sink_path)


def _versioned_upsert(spark: SparkSession, path: str, keys: list[str], buckets: int):
    """foreachBatch handler: upsert the batch's rows, later batches winning per key."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("version", F.struct(F.lit(batch_id).cast("long").alias("batch")))
        upsert(spark, path, updates, keys, buckets)

    return handle


def completed_counts(rows: DataFrame, status: str = "Completed") -> DataFrame:
    """Streaming rows per release and completion month, the year being the row's release."""
    counted = rows.where((F.col("status") == status) & F.col("completion").endswith(F.col("release")))
    return counted.groupBy("release", month_prefix("completion").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )


def sponsor_counts(rows: DataFrame) -> DataFrame:
    """Streaming rows per release and sponsor, the missing sponsor as one group."""
    return rows.groupBy("release", "sponsor").agg(F.count(F.lit(1)).alias("n"))


def start_completed_by_month(
    spark: SparkSession, rows: DataFrame, result_path: str, checkpoint: str,
    trigger: dict | None = None, buckets: int = 8,
) -> StreamingQuery:
    """Maintain completed counts per release and month in the table at ``result_path``."""
    handler = _versioned_upsert(spark, result_path, ["release", "month"], buckets)
    return _start(completed_counts(rows), checkpoint, handler, trigger)


def read_completed_by_month(spark: SparkSession, result_path: str) -> DataFrame:
    return read_table_or_empty(spark, result_path, "release string, month string, n long").select(
        "release", month_number("month").alias("month_no"), "month", "n"
    )


def start_sponsor_counts(
    spark: SparkSession, rows: DataFrame, result_path: str, checkpoint: str,
    trigger: dict | None = None, buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Maintain rows per release and sponsor in the table at ``result_path``."""
    handler = _versioned_upsert(spark, result_path, ["release", "sponsor"], buckets)
    return _start(sponsor_counts(rows), checkpoint, handler, trigger)


def read_sponsor_counts(spark: SparkSession, result_path: str) -> DataFrame:
    return read_table_or_empty(spark, result_path, "release string, sponsor string, n long").select("release", "sponsor", "n")


def row_fingerprint(columns: list[str]) -> Column:
    """SHA-256 of a row's values as 32 bytes; NULL and empty text differ, timestamps at full precision."""
    values = [
        F.unix_micros(F.col(c)).alias(c) if c == "loaded_at" else F.col(c).alias(c)
        for c in columns
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row once, however far apart its copies arrive (streaming)."""
    keyed = rows.withColumn("row_key", row_fingerprint(TRIALS_COLUMNS))
    return keyed.dropDuplicates(["row_key"]).select(*TRIALS_COLUMNS)


def start_dedup(rows: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct row to Parquet at ``output_path`` exactly once."""
    return _start(distinct_rows(rows), checkpoint, None, trigger, "append", output_path)


def start_merge_current(
    spark: SparkSession, rows: DataFrame, table_path: str, checkpoint: str,
    trigger: dict | None = None, buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Keep the current-version table at ``table_path`` up to date by upsert."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_current(spark, table_path, release_candidates(batch), buckets)

    return _start(rows, checkpoint, handle, trigger, "append")


_KEPT_LINES = "line_no long, value string, file_name string, batch long"


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


STREAM_SPONSOR_COUNTS_SQL = """
SELECT release, sponsor, count(*) AS n FROM trials GROUP BY release, sponsor
"""

STREAM_DEDUP_TRIALS_SQL = """
SELECT DISTINCT * FROM trials
"""
