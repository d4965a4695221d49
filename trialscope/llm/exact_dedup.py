"""Exact de-duplication against a persistent index of text digests.

The index is a catalog table with one row per distinct text ever accepted:
its SHA-256 digest and the id of the document that stays. It is bucketed and
sorted by digest, so each new batch is checked by a sort-merge anti join that
never shuffles or re-sorts the index, and only new digests are appended.

Defined results: a null text counts as empty; texts are equal when identical
after lower-casing A-Z; of equal texts within a batch the largest doc_id
stays, and a text the index already holds keeps its earlier document. Rows
that repeat both id and text are copies of each other: one of them stays. A
batch run again after its digests were appended gives the same answer. An
empty batch returns no rows.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.session import stored

DIGEST_BUCKETS = 64
# Members of one digest are spread over this many join keys, so a text that
# a third of all documents share is not gathered into one task.
SALTS = 64


def normalised_text(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _append(index_rows: DataFrame, index_table: str, buckets: int) -> None:
    (
        index_rows.repartition(buckets, "digest")
        .write.mode("append")
        .format("parquet")
        .bucketBy(buckets, "digest")
        .sortBy("digest")
        .saveAsTable(index_table)
    )


def deduplicate(
    docs: DataFrame,
    index_table: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    buckets: int = DIGEST_BUCKETS,
) -> DataFrame:
    """Check ``docs`` against ``index_table``, append what is new, and say for each row what stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row; ``group_size`` counts the rows of this batch with that text.
    ``buckets`` applies when the index is first written.
    """
    spark = docs.sparkSession
    # Texts are read once; everything below moves 32-byte digests.
    members = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.unhex(F.sha2(normalised_text(F.col(text_column)), 256)).alias("digest"),
        )
        .groupBy("digest", "doc_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS)))
    )
    groups = members.groupBy("digest").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("copies").alias("group_size"),
        F.collect_set("salt").alias("salts"),
    )
    if spark.catalog.tableExists(index_table):
        known = spark.table(index_table).select("digest").hint("merge")
        fresh = groups.join(known, "digest", "left_anti")
    else:
        fresh = groups
    _append(fresh.select("digest", "doc_id"), index_table, buckets)

    stays = spark.table(index_table).select("digest", F.col("doc_id").alias("keep_id")).hint("merge")
    answers = groups.join(stays, "digest").select(
        "digest", "keep_id", "group_size", F.explode("salts").alias("salt")
    )
    is_keeper = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.join(answers, ["digest", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        is_keeper.alias("is_keeper"),
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("is_keeper") & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents, checked against an index that starts empty."""
    index_table = f"text_digests_{uuid.uuid4().hex[:12]}"
    return deduplicate(spark.read.parquet(f"{tables_dir}/documents.parquet"), index_table)
