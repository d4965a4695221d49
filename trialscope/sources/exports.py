"""Delivering registry records as extract files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.schema import REGISTRY_FIELDS, REGISTRY_HEADER
from trialscope.session import stored
from trialscope.sources.folders import write_text_files

FILE_RECORDS = 5000


def _written(field: str) -> Column:
    """A field as it stands in a file: quoted if it holds a separator, a quote or a carriage return."""
    text = F.coalesce(F.col(field), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[|"\r]'), quoted).otherwise(text)


def extract_lines(records: DataFrame, file_records: int = FILE_RECORDS) -> DataFrame:
    """``file_name, line_no, value`` of the extract files that hold ``records`` (``release`` and the nine fields).

    Each release fills files of ``file_records`` records in order of id. Records are sorted
    over all tasks and numbered from the counts of each, so no task handles a whole release.
    """
    line = F.concat_ws("|", *map(_written, REGISTRY_FIELDS))
    in_order = records.select("release", "id", line.alias("value")).repartitionByRange("release", "id")
    placed = stored(
        in_order.sortWithinPartitions("release", "id", "value").select(
            "release", "value", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")
        ),
        "extract_lines",
    )
    parts = placed.groupBy("release", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("release").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("release", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    nth = F.col("place") + F.col("shift")
    numbered = placed.join(shifts, ["release", "part"]).select(
        "release", F.floor(nth / file_records).alias("batch"), (nth % file_records + 2).alias("line_no"), "value"
    )
    heads = numbered.where("line_no = 2").withColumn("line_no", F.lit(1).cast("long")).withColumn("value", F.lit("|".join(REGISTRY_HEADER)))
    name = F.format_string("registry_%s/batch_%d.psv", "release", "batch")
    return numbered.unionByName(heads).select(name.alias("file_name"), "line_no", "value")


def export_registry(records: DataFrame, target: str, file_records: int = FILE_RECORDS) -> DataFrame:
    """Write ``records`` as extract files below ``target``/files and return their lines.

    A line feed would end a record early, so records that hold one are listed in the table
    ``target``/left_out instead. Files of an earlier export are replaced.
    """
    broken = F.exists(F.array(*REGISTRY_FIELDS), lambda field: F.coalesce(field.contains("\n"), F.lit(False)))
    records.where(broken).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{target}/left_out")
    lines = stored(extract_lines(records.where(~broken), file_records), "extract_files")
    write_text_files(lines, f"{target}/files")
    return lines
