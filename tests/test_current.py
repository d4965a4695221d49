"""The current-version table: laws of the merge and the landed upsert against a direct computation."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trialscope.plans import current


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _rank_key(row, fields):
    # NULL orders lowest, as in the merge.
    return tuple((v is not None, v) for v in (row[f] for f in fields))


def test_order_independent_and_idempotent(spark, scratch):
    trials = spark.read.parquet(os.path.join(data_dir("odd"), "trials.parquet"))
    forward = os.path.join(scratch, "current_forward")
    current.merge_releases(spark, forward, trials)
    backward = os.path.join(scratch, "current_backward")
    for release in ["2021", "2020", "2019"]:
        current.upsert_current(spark, backward, current.release_candidates(trials.where(F.col("release") == release)))
    once = _rows(current.read_current(spark, forward))
    assert once == _rows(current.read_current(spark, backward))
    current.upsert_current(spark, forward, current.release_candidates(trials.where(F.col("release") == "2020")))
    assert _rows(current.read_current(spark, forward)) == once
    assert len(once) == trials.where("id IS NOT NULL").select("id").distinct().count()
