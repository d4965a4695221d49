"""ZIP archives of registry extracts, unpacked on the executors.

Spark has no ZIP reader, so archives (rows of ``path`` and ``content`` bytes,
as ``binaryFile`` or the ``trial_archives`` table provides them) pass through
one ``mapInArrow`` function. Each archive is checked completely (every
member's CRC) before any of its lines is emitted, then its members are
streamed line by line into bounded Arrow batches, so a task holds one
archive's compressed bytes and one output batch at a time. Nothing is
extracted to disk, and member names are never used as paths.

Parallelism comes from the number of archives: they are spread over tasks
by a round-robin repartition before unpacking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARCHIVE_LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

ARCHIVE_ISSUES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Output rows per Arrow batch yielded by the unpacking function.
LINES_PER_BATCH = 8192


def _zip_scanner(emit_lines: bool, lines_per_batch: int = LINES_PER_BATCH):
    """Build the per-partition function; self-contained so executors need no package import."""

    def scan(batches):
        import io
        import zipfile

        import pyarrow as pa

        line_names = ["archive", "member", "line_no", "value"]
        issue_names = ["path", "member", "reason"]

        def unsafe(name: str) -> bool:
            normal = name.replace("\\", "/")
            return normal.startswith("/") or ".." in normal.split("/")

        def open_checked(data: bytes):
            try:
                archive = zipfile.ZipFile(io.BytesIO(data))
                if archive.testzip() is not None:
                    return None
                return archive
            except Exception:
                return None

        cols = {n: [] for n in (line_names if emit_lines else issue_names)}

        def flush():
            batch = pa.RecordBatch.from_pydict(
                cols,
                schema=pa.schema(
                    [("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("value", pa.string())]
                    if emit_lines
                    else [("path", pa.string()), ("member", pa.string()), ("reason", pa.string())]
                ),
            )
            for values in cols.values():
                values.clear()
            return batch

        for batch in batches:
            paths = batch.column(0)
            contents = batch.column(1)
            for i in range(batch.num_rows):
                path = paths[i].as_py()
                archive = open_checked(contents[i].as_py())
                if archive is None:
                    if not emit_lines:
                        cols["path"].append(path)
                        cols["member"].append(None)
                        cols["reason"].append("unreadable")
                    continue
                for info in archive.infolist():
                    if unsafe(info.filename):
                        if not emit_lines:
                            cols["path"].append(path)
                            cols["member"].append(info.filename)
                            cols["reason"].append("unsafe_member")
                        continue
                    if not emit_lines or info.is_dir():
                        continue
                    with archive.open(info) as member:
                        for line_no, raw in enumerate(member, start=1):
                            if raw.endswith(b"\n"):
                                raw = raw[:-1]
                            if raw.endswith(b"\r"):
                                raw = raw[:-1]
                            cols["archive"].append(path)
                            cols["member"].append(info.filename)
                            cols["line_no"].append(line_no)
                            cols["value"].append(raw.decode("utf-8", errors="replace"))
                            if len(cols["value"]) >= lines_per_batch:
                                yield flush()
                archive.close()
        if any(cols.values()):
            yield flush()

    return scan


def _spread(archives: DataFrame) -> DataFrame:
    """Archive rows spread over tasks, only the columns unpacking needs."""
    spark = archives.sparkSession
    return archives.select("path", "content").repartition(spark.sparkContext.defaultParallelism)


def read_archive_lines(archives: DataFrame) -> DataFrame:
    """Lines of every safe member of every readable archive: archive, member, line_no, value.

    Lines split on line feeds with one trailing carriage return removed;
    unreadable archives and unsafe members contribute nothing.
    """
    return _spread(archives).mapInArrow(_zip_scanner(True), ARCHIVE_LINES_SCHEMA)


def corrupt_archives(archives: DataFrame) -> DataFrame:
    """Archives that do not read completely, and members whose names escape the target folder."""
    return _spread(archives).mapInArrow(_zip_scanner(False), ARCHIVE_ISSUES_SCHEMA)


def read_zip_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """ZIP files from storage as ``path, modified_at, length, content`` rows."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(path_glob)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )
