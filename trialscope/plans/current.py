"""The current-version study table: yearly releases and landed extracts merged by study id.

Each stored row carries a ``version`` struct that orders candidates:

* rows rank by release first, so a later release replaces what landed before it;
* within a release, landed rows rank above table rows: table rows by (loaded_at,
  status, completion, sponsor), landed rows by (file_name, line_no).

NULL fields order lowest; rows that tie on all of these are ordered by
their remaining fields (start, type, submission, conditions, interventions),
so the choice never depends on arrival order. Because the winner is a
maximum, merges commute and re-applying a release or a landed batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.operators.versions import DEFAULT_BUCKETS, read_table_or_empty, upsert
from trialscope.schema import REGISTRY_FIELDS, TRIALS_SCHEMA

CURRENT_COLUMNS = [*REGISTRY_FIELDS, "release", "loaded_at"]

_VERSION = T.StructType([
    T.StructField("release", T.StringType()),
    T.StructField("landed", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("completion", T.StringType()),
    T.StructField("sponsor", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
])


def release_candidates(trials: DataFrame) -> DataFrame:
    """Release rows with their version; rows without an id are left out."""
    version = F.struct(
        F.col("release"),
        F.lit(0).alias("landed"),
        F.col("loaded_at"),
        F.col("status"),
        F.col("completion"),
        F.col("sponsor"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
    ).cast(_VERSION)
    return trials.where(F.col("id").isNotNull()).select(*CURRENT_COLUMNS, version.alias("version"))


def landed_candidates(parsed: DataFrame) -> DataFrame:
    """Parsed landed registry rows with their version; loaded_at is unknown (NULL)."""
    version = F.struct(
        F.col("release"),
        F.lit(1).alias("landed"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("completion"),
        F.lit(None).cast("string").alias("sponsor"),
        F.col("file_name"),
        F.col("line_no"),
    ).cast(_VERSION)
    return parsed.where(F.col("id").isNotNull()).select(
        *REGISTRY_FIELDS,
        F.col("release"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
        version.alias("version"),
    )


def upsert_current(spark: SparkSession, path: str, candidates: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge candidate rows (non-NULL ids) into the current table at ``path``."""
    upsert(spark, path, candidates.where(F.col("id").isNotNull()), "id", buckets)


def merge_releases(spark: SparkSession, path: str, trials: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Apply every release of ``trials`` to the current table, one release at a time."""
    # One small row per release comes back: the list of yearly extracts.
    releases = sorted(r.release for r in trials.select("release").distinct().collect() if r.release is not None)
    for release in releases:
        upsert_current(spark, path, release_candidates(trials.where(F.col("release") == release)), buckets)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current table: one row per study id, columns in their documented order."""
    schema = T.StructType([TRIALS_SCHEMA[name] for name in CURRENT_COLUMNS])
    return read_table_or_empty(spark, path, schema).select(*CURRENT_COLUMNS)


MERGE_RELEASES_CURRENT_SQL = """
SELECT id, sponsor, status, start, completion, type, submission, conditions, interventions, release, loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY release DESC NULLS LAST, loaded_at DESC NULLS LAST, status DESC NULLS LAST,
                 completion DESC NULLS LAST, sponsor DESC NULLS LAST, start DESC NULLS LAST,
                 type DESC NULLS LAST, submission DESC NULLS LAST, conditions DESC NULLS LAST,
                 interventions DESC NULLS LAST) AS r
      FROM trials WHERE id IS NOT NULL) AS ranked
WHERE r = 1
"""
