"""Files, archives and releases that arrive again, in parts, or without rows.

The registry lines and archives here are made up for these tests.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

import pytest

from trialscope.plans import jobs
from trialscope.sources import staging

HEADER = "Id|Sponsor|Status|Start|Completion|Type|Submission|Conditions|Interventions"
FILE = "landing/registry_2022/a.psv"


def study(number: int, status: str = "Completed") -> str:
    return f"CT{number}|S|{status}|Jan 2022|May 2022|Interventional|Jan 1, 2022|Flu|Drug: A"


def line_rows(spark, values: list[str | None], file_name: str = FILE):
    """Lines numbered from 1; None leaves a number out."""
    rows = [(file_name, number, value) for number, value in enumerate(values, 1) if value is not None]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


@pytest.fixture
def folder(scratch) -> str:
    return os.path.join(scratch, uuid.uuid4().hex)


def archive(*members: str) -> bytearray:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as packed:
        for number, text in enumerate(members):
            packed.writestr(f"{number}.psv", text)
    return bytearray(content.getvalue())


def test_a_restaged_dataset_replaces_its_rows_even_when_rejected(spark, folder):
    good, other = f"{HEADER}\n{study(1)}\n", f"Id|{HEADER[3:].replace('Start', 'Begin')}\n{study(2)}\n"

    def stage(*archives: tuple[str, bytearray]) -> set:
        rows = [(path, None, len(content), content) for path, content in archives]
        given = spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")
        staging.stage_archives(given, folder)
        return {(row["dataset"], row["id"]) for row in staging.read_staged(spark, folder).collect()}

    assert stage(("x/r.zip", archive(good)), ("x/s.zip", archive(good)), ("x/t.zip", archive(good))) == {
        ("r", "CT1"), ("s", "CT1"), ("t", "CT1")
    }
    assert stage(("x/r.zip", archive(good, other)), ("x/s.zip", archive(good)[:40])) == {("t", "CT1")}
    assert stage(("p/t.zip", archive(good)), ("q/t.zip", archive(other))) == set()


def test_jobs_return_no_rows_for_empty_tables(spark, folder, sf0001):
    for name in ("trials", "landed_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.merge_releases_current, jobs.merge_landed_release, jobs.stream_completed_by_month,
                jobs.stream_sponsor_counts, jobs.stream_merge_current, jobs.stream_ingest_registry_files):
        assert job(spark, folder).count() == 0, job.__name__
