"""Folders of text files: read with their line numbers, and written one file per name.

Spark reads a large file in several splits and doesn't number lines. Here each
split's lines are counted, a running sum over the splits of a file gives the
number of its first line, and every line adds its place within its split.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.operators.joins import broadcast_if_small
from trialscope.session import stored


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, a path as Spark names it, and the path within it."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@") if ":" in path else path)


def _name_within(folder: str):
    """A file's name below ``folder``, or its whole path where that can't be told."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = re.escape(re.sub("^[a-z0-9]+:/*", "/", folder).strip("/"))
    below = F.regexp_extract(path, f"^.*?/{root}/+(.*)$", 1)
    return F.when(below != "", below).otherwise(path)


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, value`` of all text files below ``folder``; only a line feed ends a line.

    ``file_name`` is the name below the folder. The lines are stored once in columns, since
    finding headers, parsing and quarantining all read them.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    placed = stored(
        files.select(
            _name_within(folder).alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            "value",
        ),
        "text_lines",
    )
    splits = placed.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    numbered = splits.select(
        "file_name", "split", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift")
    )
    return placed.join(broadcast_if_small(numbered), ["file_name", "split"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "value"
    )


def write_text_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write ``file_name, line_no, value`` rows as text files below ``folder``; return ``file_name, lines``.

    A file of the same name is replaced. Each file is written by one task, in order of line
    number, under a temporary name that it loses when it is complete, so an interrupted task
    leaves no half file.
    """
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        attempt = TaskContext.get().taskAttemptId()
        name, file, count = None, None, 0

        def finished() -> pa.RecordBatch:
            file.close()
            store.move(temporary, f"{root}/{name}")
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], names=["file_name", "lines"])

        for batch in batches:
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != name:
                    if file:
                        yield finished()
                    parent, _, last = f"{root}/{own}".rpartition("/")
                    store.create_dir(parent, recursive=True)
                    temporary = f"{parent}/.{last}.{attempt}"
                    name, file, count = own, store.open_output_stream(temporary), 0
                file.write((value or "").encode() + b"\n")
                count += 1
        if file:
            yield finished()

    in_order = lines.select("file_name", "value", "line_no").repartition("file_name").sortWithinPartitions("file_name", "line_no")
    return stored(in_order.mapInArrow(write, "file_name string, lines long"), "written_files")
