"""Readers, header removal, file listings and the catalog, as round trips through files the tests write."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import functions as F

from trialscope.operators.joins import exclude_listed
from trialscope.sources import archives, catalog, tables

PIPE_HEADER = "Id|Sponsor|Status|Start|Completion|Type|Submission|Conditions|Interventions"


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_pipe_and_csv_readers_bind_by_header(spark, scratch):
    # Made-up registry and penalty rows for the test.
    folder = os.path.join(scratch, "readers")
    _write(
        os.path.join(folder, "pipe", "a.psv"),
        PIPE_HEADER + "\nT1|Acme|Completed|x|Jan 2021|Interventional|x|Asthma,,Obesity|x\n"
        "T2||Terminated|x|Feb 2021|Observational|x||x\n",
    )
    rows = tables.read_pipe_delimited(spark, os.path.join(folder, "pipe")).orderBy("Id").collect()
    assert [(r.Id, r.Sponsor, r.Conditions) for r in rows] == [("T1", "Acme", "Asthma,,Obesity"), ("T2", None, None)]
    _write(
        os.path.join(folder, "csv", "p.csv"),
        'Company,Parent_Company,Secondary_Offense\n"Birch One, LLC","Birch Labs, Inc.",bribery\n'
        'Acme,"Acme ""Big"" Pharma",fraud\n',
    )
    rows = tables.read_csv(spark, os.path.join(folder, "csv")).orderBy("Company").collect()
    assert [(r.Company, r.Parent_Company) for r in rows] == [
        ("Acme", 'Acme "Big" Pharma'),
        ("Birch One, LLC", "Birch Labs, Inc."),
    ]


def test_lines_and_drop_header(spark, scratch):
    path = _write(os.path.join(scratch, "lines", "one.psv"), f"{PIPE_HEADER}\nT1|a\n{PIPE_HEADER}\nT2|b\n")
    lines = tables.read_lines(spark, path)
    assert [r.value for r in tables.drop_header(lines).collect()] == ["T1|a", "T2|b"]
    numbered = spark.createDataFrame(
        [("f", 1, PIPE_HEADER), ("f", 2, "T1|a"), ("f", 3, PIPE_HEADER), ("f", 4, "T2|b")],
        "file_name string, line_no long, value string",
    )
    assert [r.value for r in tables.drop_header(numbered).orderBy("line_no").collect()] == ["T1|a", "T2|b"]
    assert tables.drop_header(numbered, "T1|a").count() == 3


def test_zip_files_and_listing_from_storage(spark, scratch):
    folder = os.path.join(scratch, "zips")
    os.makedirs(folder, exist_ok=True)
    for year in ("2020", "2021"):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr(f"registry_{year}.psv", f"{PIPE_HEADER}\nT{year}|S|Completed|x|x|x|x|x|x\n")
        with open(os.path.join(folder, f"registry_{year}.zip"), "wb") as fh:
            fh.write(buf.getvalue())
    listing = tables.file_inventory(tables.read_file_listing(spark, folder)).collect()
    assert sorted(r.name for r in listing) == ["registry_2020.zip", "registry_2021.zip"]
    lines = archives.read_archive_lines(archives.read_zip_files(spark, folder))
    values = sorted(r.value for r in lines.where(F.col("line_no") == 2).collect())
    assert values == ["T2020|S|Completed|x|x|x|x|x|x", "T2021|S|Completed|x|x|x|x|x|x"]


def test_catalog_publish_twice_keeps_one_copy(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "x string")
    catalog.ensure_database(spark, "catalog_test_db")
    catalog.ensure_database(spark, "catalog_test_db")
    catalog.publish(df, "catalog_test_db", "letters")
    catalog.publish(df, "catalog_test_db", "letters")
    df.createOrReplaceTempView("letters_view")
    counts = {r.table_name: r.n_rows for r in catalog.table_row_counts(spark, "catalog_test_db").collect()}
    assert counts == {"letters": 3}
    assert df.count() == 3


def test_broadcast_exclusion_checks_size(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    listed = spark.createDataFrame([("a",), ("a",)], "key string")
    kept = exclude_listed(left, "k", listed, broadcast=True)
    assert {(r.k, r.v) for r in kept.collect()} == {(None, 3), ("b", 2)}
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
