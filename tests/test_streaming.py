"""Streaming jobs: many micro-batches, a stop and a restart from the checkpoint, same answers as batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trialscope.plans import current, releases
from trialscope.schema import TRIALS_COLUMNS, TRIALS_SCHEMA
from trialscope.streaming import registry as streams


def _split_by_loaded_at(spark, tables_dir, folder, pieces, total=6):
    """Write the chosen pieces of the trials table, cut in loaded_at order, as files that feed a stream."""
    trials = spark.read.parquet(os.path.join(tables_dir, "trials.parquet"))
    ordered = trials.withColumn("piece", F.ntile(total).over(_window()))
    for i in pieces:
        ordered.where(F.col("piece") == i).drop("piece").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"piece={i:02d}")
        )
    return trials


def _window():
    from pyspark.sql import Window

    return Window.orderBy("loaded_at")


def _stream(spark, folder, files_per_batch=1):
    return (
        spark.readStream.schema(TRIALS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_counts_dedup_and_merge_survive_restart(spark, scratch):
    tables_dir = data_dir("odd")
    source = os.path.join(scratch, "stream_source")
    trials = _split_by_loaded_at(spark, tables_dir, source, [1, 2, 3, 5, 6])
    out = os.path.join(scratch, "stream_out")

    def run_all():
        trigger = {"availableNow": True}
        queries = [
            streams.start_completed_by_month(spark, _stream(spark, source), f"{out}/months", f"{out}/ck_months", trigger),
            streams.start_sponsor_counts(spark, _stream(spark, source), f"{out}/sponsors", f"{out}/ck_sponsors", trigger),
            streams.start_dedup(_stream(spark, source), f"{out}/dedup", f"{out}/ck_dedup", trigger),
            streams.start_merge_current(spark, _stream(spark, source), f"{out}/current", f"{out}/ck_current", trigger),
        ]
        for q in queries:
            streams.run_until_done(q)

    # A first run, then a restart from the checkpoints after a late file lands.
    run_all()
    _split_by_loaded_at(spark, tables_dir, source, [4])
    run_all()

    months = [tuple(r) for r in streams.read_completed_by_month(spark, f"{out}/months").collect()]
    expected_months = [tuple(r) for r in releases.completed_by_month_per_release(trials).collect()]
    assert _sorted(months) == _sorted(expected_months)

    sponsors = [tuple(r) for r in streams.read_sponsor_counts(spark, f"{out}/sponsors").collect()]
    expected_sponsors = [tuple(r) for r in trials.groupBy("release", "sponsor").count().collect()]
    assert _sorted(sponsors) == _sorted(expected_sponsors)

    dedup = spark.read.parquet(f"{out}/dedup").select(*TRIALS_COLUMNS)
    assert _sorted([tuple(r) for r in dedup.collect()]) == _sorted([tuple(r) for r in trials.distinct().collect()])

    merged = [tuple(r) for r in current.read_current(spark, f"{out}/current").collect()]
    batch_path = os.path.join(scratch, "stream_batch_current")
    current.merge_releases(spark, batch_path, trials)
    assert _sorted(merged) == _sorted([tuple(r) for r in current.read_current(spark, batch_path).collect()])
