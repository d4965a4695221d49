"""Reading the registry tables and raw delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("trials", "violations", "parent_companies", "landed_lines", "trial_archives")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table from a folder of tables; filters and projections push into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, schema, files_per_batch: int | None = None
) -> DataFrame:
    """A table's files read as a stream; ``files_per_batch`` caps the files per micro-batch.

    Without a cap each trigger takes every file that has landed, which keeps
    the per-batch commit cost (state store, sink write) from multiplying.

    A table stored as a folder of files is streamed from that folder; a table
    stored as a single file is streamed from its parent folder, restricted to
    that file name (a streaming source needs a folder).
    """
    path = table_path(tables_dir, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1])
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def register_tables(spark: SparkSession, tables_dir: str, names=TABLE_NAMES) -> None:
    """Name the tables of a folder as session views, so SQL and ``spark.table`` can use them."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def read_pipe_delimited(spark: SparkSession, path: str, **options) -> DataFrame:
    """Pipe-delimited text with a header; every column a nullable string, bound by header name."""
    return spark.read.options(**options).csv(path, sep="|", header=True)


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Comma-delimited text with a header, honouring quotes; every column a string."""
    return spark.read.options(**{"escape": '"', **options}).csv(path, header=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A file or folder as raw text lines (column ``value``)."""
    return spark.read.text(path)


def drop_header(lines: DataFrame, header: str | None = None, column: str = "value") -> DataFrame:
    """Remove every line equal to the header, so headers repeated inside files go too.

    Without ``header`` the first line of the input (by ``line_no`` when
    present) is the header; it is found with an aggregate, not collected.
    """
    if header is not None:
        return lines.where(F.col(column) != F.lit(header))
    if "line_no" in lines.columns:
        first = lines.agg(F.min_by(column, "line_no").alias("_header"))
    else:
        first = lines.limit(1).select(F.col(column).alias("_header"))
    return lines.join(F.broadcast(first), F.col(column) == F.col("_header"), "left_anti")


def preview_lines(lines: DataFrame, file_name: str, k: int = 10) -> DataFrame:
    """The first ``k`` raw lines of one landed file, in line order, unchanged."""
    return (
        lines.where(F.col("file_name") == file_name)
        .select("line_no", "value")
        .orderBy("line_no")
        .limit(k)
    )


def preview_first_file(lines: DataFrame, k: int = 10, suffix: str = ".psv") -> DataFrame:
    """The first ``k`` lines of the landed file with the smallest name ending in ``suffix``.

    The file is chosen with an aggregate and a semi join, not a driver round trip.
    """
    first = lines.where(F.col("file_name").endswith(suffix)).agg(F.min("file_name").alias("file_name"))
    return lines.join(first, "file_name", "left_semi").select("line_no", "value").orderBy("line_no").limit(k)


def file_inventory(files: DataFrame) -> DataFrame:
    """Archives or files that landed: base name, size and modification time, contents unread."""
    return files.select(
        F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("name"),
        F.col("length"),
        F.col("modified_at"),
    )


def read_file_listing(spark: SparkSession, path_glob: str) -> DataFrame:
    """List files from storage in the shape of ``trial_archives`` without reading their bytes."""
    return (
        spark.read.format("binaryFile")
        .load(path_glob)
        .select(F.col("path"), F.col("modificationTime").alias("modified_at"), F.col("length"))
    )


ARCHIVE_INVENTORY_SQL = """
SELECT regexp_extract(path, '([^/]*)$', 1) AS name, length, modified_at FROM trial_archives
"""

PREVIEW_SORTED_LINES_SQL = """
SELECT line_no, value FROM landed_lines
WHERE file_name = (SELECT min(file_name) FROM landed_lines WHERE ends_with(file_name, '.psv'))
ORDER BY line_no LIMIT 10
"""
