"""Staging archived registry extracts as one dataset partition per archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.functions.text import strip_bom
from trialscope.session import checkpointed
from trialscope.schema import REGISTRY_FIELDS
from trialscope.sources.archives import read_archive_lines
from trialscope.sources.landed import FileKind, REGISTRY_FILES, bound_columns, classified_lines

# Archive members are registry extracts whatever their name ends in.
ARCHIVE_MEMBERS = FileKind(
    "", REGISTRY_FILES.sep, REGISTRY_FILES.header, REGISTRY_FILES.columns, REGISTRY_FILES.required
)
MEMBER_KEYS = ("archive", "member")

STAGED_SCHEMA = T.StructType(
    [T.StructField("member", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in REGISTRY_FIELDS]
    + [T.StructField("dataset", T.StringType())]
)
STAGED_COLUMNS = ["dataset", "member", "line_no", *REGISTRY_FIELDS]


def dataset_name(archive_path: Column) -> Column:
    """The archive path's last segment without ``.zip``."""
    return F.regexp_replace(F.regexp_extract(archive_path, r"([^/]*)$", 1), r"\.zip\z", "")


def dataset_release(dataset: Column) -> Column:
    """The four digits after ``registry_`` in a dataset's name; NULL if there are none."""
    return F.nullif(F.regexp_extract(dataset, r"registry_([0-9]{4})", 1), F.lit(""))


def staged_rows(archive_lines: DataFrame) -> DataFrame:
    """Registry records of each archive, parsed by its members' header.

    A dataset whose members carry different headers is rejected whole; archives
    of one name in several folders are one dataset.
    Blank, header, unclosed-quote and wrong-width lines are dropped.
    """
    named = archive_lines.withColumn("dataset", dataset_name(F.col("archive")))
    consistent = (
        named.where(F.col("line_no") == 1)
        .groupBy("dataset")
        .agg(F.count_distinct(strip_bom("value")).alias("headers"))
        .where(F.col("headers") == 1)
        .select("dataset")
    )
    lines = named.join(consistent, "dataset", "left_semi").drop("dataset")
    good = classified_lines(lines, ARCHIVE_MEMBERS, MEMBER_KEYS).where(F.col("reason").isNull())
    return good.select(
        dataset_name(F.col("archive")).alias("dataset"), "member", "line_no", *bound_columns(ARCHIVE_MEMBERS)
    )


def stage_archives(archives: DataFrame, dest: str) -> None:
    """Unpack archives on the executors and write each one's records to its own dataset partition.

    Existing datasets that are not restaged are left as they are. A restaged
    dataset that is rejected or can't be read loses its earlier rows: a row with
    nothing but the dataset's name is written for each, and skipped on reading.
    """
    rows = staged_rows(checkpointed(read_archive_lines(archives)))
    restaged = archives.select(dataset_name(F.col("path")).alias("dataset")).distinct()
    rows = rows.unionByName(restaged, allowMissingColumns=True)
    (
        rows.hint("rebalance", "dataset")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset")
        .parquet(dest)
    )


def read_staged(spark: SparkSession, dest: str) -> DataFrame:
    """The staged datasets, columns in their documented order."""
    return spark.read.schema(STAGED_SCHEMA).parquet(dest).where("member IS NOT NULL").select(*STAGED_COLUMNS)
