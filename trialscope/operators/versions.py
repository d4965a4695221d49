"""Choosing the current version of each key, and upserting it into a bucketed table.

The winner per key is ``max(struct(version, ...))``: one aggregation with a
map-side phase (sort-based, since a struct buffer cannot live in the hash
map), so a key with very many rows is reduced in every task before the
shuffle, and the choice does not depend on input order.

The current table is Parquet partitioned by ``bucket = pmod(xxhash64(key), N)``.
An upsert rewrites only the buckets its updates touch: it reads those
buckets (a filter on their numbers, which prunes partitions), picks
the winners again, checkpoints the result (so the overwrite never reads the
files it replaces) and overwrites just those partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from trialscope.session import checkpointed, stored

# Buckets of a current table; fixed when the table is created. Size it so a
# bucket holds a few hundred megabytes (thousands of buckets for very large tables).
DEFAULT_BUCKETS = 16


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(rows: DataFrame, key: str | list[str], version: str = "version") -> DataFrame:
    """One row per key: the row with the greatest ``version`` struct (ties by the other columns).

    NULL key values form their own group.
    """
    keys = _keys(key)
    others = [c for c in rows.columns if c not in (*keys, version)]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("best")
    return rows.groupBy(*keys).agg(best).select(*keys, F.col("best.*"))


def bucket_of(keys: list[str], buckets: int) -> Column:
    """The storage bucket of a key: a stable hash modulo the bucket count."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def read_table_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def read_table_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, without rows when nothing has been written there yet."""
    found = read_table_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str | list[str],
    buckets: int = DEFAULT_BUCKETS,
    version: str = "version",
) -> None:
    """Merge ``updates`` into the bucketed table at ``path`` keeping the greatest version per key.

    Idempotent: applying the same updates again leaves the table unchanged. The
    updates are computed once, however many steps read them.
    """
    keys = _keys(key)
    candidates = stored(updates.withColumn("bucket", bucket_of(keys, buckets)), "updates")
    current = read_table_or_none(spark, path, candidates.schema)
    if current is not None:
        # Only the buckets the updates touch are read back; there are at most ``buckets`` numbers.
        touched = [row["bucket"] for row in candidates.select("bucket").distinct().collect()]
        existing = current.where(F.col("bucket").isin(touched)).select(*candidates.columns)
        # One aggregation over old and new rows: the winner is a maximum, so the order of
        # arrival and any pre-aggregation make no difference. The overwrite below replaces
        # files this plan reads, so the result is materialised first.
        merged = checkpointed(latest_per_key(existing.unionByName(candidates), keys, version))
    else:
        merged = latest_per_key(candidates, keys, version)
    (
        merged.select(*candidates.columns)
        .repartition("bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )
