"""Text folders, and the reports that start from files or archives."""

from __future__ import annotations

import io
import zipfile
from collections import Counter
from pathlib import Path

import pytest

from trialscope.plans import jobs, reports
from trialscope.schema import LANDED_LINES_SCHEMA, REGISTRY_HEADER
from trialscope.sources.folders import read_text_folder, write_text_files


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def small_splits(spark):
    """Reads files in splits of 64 bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "64")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_lines_are_numbered_over_splits(spark, scratch, small_splits):
    folder = Path(scratch, "numbered +%20 files")
    texts = {"a/one.psv": [f"line {n}\r" + "x" * (n % 70) for n in range(200)], "two é.csv": ["", "ü", ""], "a/three.txt": ["only"]}
    for name, lines in texts.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    expected = [(name, at, line) for name, lines in texts.items() for at, line in enumerate(lines, 1)]
    assert found(read_text_folder(spark, str(folder))) == sorted(expected, key=repr)


def test_written_files_read_back_and_replace_earlier_ones(spark, scratch):
    folder = f"{scratch}/written_files"
    rows = [("b/x.psv", 2, "second"), ("b/x.psv", 1, "first"), ("y.csv", 7, "é|\r")]
    write_text_files(spark.createDataFrame([("y.csv", 1, "old"), ("y.csv", 2, "old")], LANDED_LINES_SCHEMA), folder)
    for _ in range(2):
        written = write_text_files(spark.createDataFrame(rows, LANDED_LINES_SCHEMA), folder)
        assert found(written) == [("b/x.psv", 2), ("y.csv", 1)]
    assert Path(folder, "b/x.psv").read_text() == "first\nsecond\n"
    assert found(read_text_folder(spark, folder)) == [("b/x.psv", 1, "first"), ("b/x.psv", 2, "second"), ("y.csv", 1, "é|\r")]


# ---------------------------------------------------------------- archives

def archive(*rows):
    """A ZIP archive with one registry extract; rows are id, sponsor, status, completion, type and conditions."""
    lines = ["|".join(REGISTRY_HEADER)]
    lines += [f"{id}|{sponsor}|{status}||{completion}|{kind}||{conditions}|" for id, sponsor, status, completion, kind, conditions in rows]
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        file.writestr("extract.psv", "\n".join(lines) + "\n")
    return data.getvalue()


def test_staged_releases_are_compared_in_one_report(spark, scratch):
    many = [(str(n), f"S{n % 12:02}", "Completed", "Mar 2020", "A", "x,,y,z,u,v,w") for n in range(24)]
    archives = spark.createDataFrame(
        [
            ("in/registry_2020_a.zip", archive(*many, ("", "P", "completed", "Mar 2020", "", ""))),
            ("in/registry_2021_a.zip", archive(("1", "P", "Completed", "May 2020", "A", "x"), ("1", "", "Completed", "??? 2021", "B", "x"))),
            ("in/registry_2021_b.zip", b"broken"),
        ],
        "path string, content binary",
    )
    violations = spark.createDataFrame([("P",), (None,)], "parent_company string")
    for _ in range(2):
        report = reports.staged_releases_report(spark, archives, violations, work=f"{scratch}/staged_report")
        rows = found(report)
    assert [row for row in rows if row[0] == "2021"] == [
        ("2021", "completed_months", "???", 1), ("2021", "conditions", "x", 2), ("2021", "studies", None, 1),
        ("2021", "types", "A", 1), ("2021", "types", "B", 1),
    ]
    first = {(analysis, label): n for release, analysis, label, n in rows if release == "2020"}
    assert first[("studies", None)] == 24 and first[("types", None)] == 1 and first[("completed_months", "Mar")] == 24
    assert {label for analysis, label in first if analysis == "conditions"} == {"", "u", "v", "w", "x"}
    assert {label for analysis, label in first if analysis == "unlisted_sponsors"} == {f"S{n:02}" for n in range(10)}
    assert spark.read.parquet(f"{scratch}/staged_report/issues").count() == 1


def test_refreshing_again_changes_nothing(spark, scratch, odd):
    target = f"{scratch}/refreshed"
    first = found(jobs.refresh_current_report(spark, odd, target=target, k=3))
    kept = [found(spark.read.parquet(f"{target}/{name}")) for name in ("current", "penalties", "registry")]
    assert found(jobs.refresh_current_report(spark, odd, target=target, k="3")) == first
    assert [found(spark.read.parquet(f"{target}/{name}")) for name in ("current", "penalties", "registry")] == kept

    studies = jobs.merge_landed_release(spark, odd).collect()
    parents = {row[0] for row in spark.read.parquet(f"{odd}/violations.parquet").select("parent_company").collect()}
    parents |= {row["parent_company"] for row in jobs.ingest_violation_files(spark, odd).collect()}
    expected = Counter({("studies", None): len(studies)})
    expected.update(("statuses", row["status"]) for row in studies)
    expected.update(("types", row["type"]) for row in studies)
    done = [row for row in studies if row["status"] == "Completed" and (row["completion"] or "").endswith("2022")]
    expected.update(("completed_months", row["completion"][:3]) for row in done)
    unlisted = Counter(row["sponsor"] for row in studies if row["sponsor"] is not None and row["sponsor"] not in parents)
    for sponsor, n in sorted(unlisted.items(), key=lambda one: (-one[1], one[0]))[:3]:
        expected[("unlisted_sponsors", sponsor)] = n
    assert {(analysis, label): n for analysis, label, n in first} == dict(expected)
