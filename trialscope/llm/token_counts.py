"""Writing flat token files, and counting the tokens of each document in them.

A flat token file is nothing but ids, one after another, with an end id after
each document and no index. It is read in blocks of bytes. Each block is searched
for end ids at once; a prefix scan over one small row per block then gives where
every block begins, how many documents ended before it, and where the last of
them ended, so a document that spans any number of blocks is counted whole.

Defined results: a document's count includes its end id; ids after the last end
id of a file are a document that is not ``complete``; an empty file has none.
Files don't share documents. Blocks must hold whole ids. When files are written, a
null text counts as empty, so it is an end id alone; repeated rows are documents of
their own, texts of any length are written whole, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.texts import chunks
from trialscope.llm.token_blocks import encoder
from trialscope.session import stored
from trialscope.sources.folders import open_store

# Beyond a vocabulary of 49 thousand, so no text is encoded as it; a tokenizer's own end id also stands for a quoted end mark.
END_ID = 65535
BLOCK_BYTES = 4 << 20
# Blocks that a task reads where there are many.
TASK_BLOCKS = 32


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the 16-bit ids of each partition's texts end to end as a file in ``folder``.

    Returns ``name, first, doc_ids``: the documents of each file in order, in stretches that begin
    with document number ``first``. The files of failed attempts are named by no row.
    """
    shared, place_of_all = open_store(folder)
    shared.create_dir(place_of_all, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, first = f"part-{task.partitionId():05d}.{task.taskAttemptId()}", 0
        store, place = open_store(folder)
        with store.open_output_stream(f"{place}/{name}") as file:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for start, stop in chunks(texts):
                    for data in encoder(tokenizer).encode(texts[start:stop]):
                        file.write(np.append(np.frombuffer(data, "<u4"), end_id).astype("<u2").tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name]), pa.array([first], pa.int64()), pa.array([ids[start:stop]], pa.list_(pa.int64()))],
                        names=["name", "first", "doc_ids"],
                    )
                    first += stop - start

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.mapInArrow(write, "name string, first long, doc_ids array<long>"))


def read_token_files(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, block, data``: the bytes of flat token files of any size, in blocks.

    Files are listed with their lengths only; each task then reads its own
    ranges. Where Python can't open the store, Spark hands over each file as one
    value, so there a file may have up to 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").withColumnRenamed("path", "file")
    block = F.explode(F.expr(f"sequence(0L, (length - 1) div {block_bytes})")).alias("block")
    ranges = files.select("file", block)
    any_file = files.select("file").first()
    try:
        if any_file:
            open_store(any_file["file"])
    except (OSError, ValueError, NotImplementedError):
        data = F.expr(f"substring(content, int(block * {block_bytes} + 1), {block_bytes})").alias("data")
        return files.select("file", block, "content").select("file", "block", data)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, place = open_store(file)
                with store.open_input_file(place) as opened:
                    data = opened.read_at(block_bytes, number * block_bytes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([number], pa.int64()), pa.array([data], pa.binary())],
                    names=["file", "block", "data"],
                )

    n = ranges.count()
    tasks = max(1, min(n, max(4 * spark.sparkContext.defaultParallelism, n // TASK_BLOCKS)))
    return ranges.repartition(tasks).mapInArrow(read, "file string, block long, data binary")


def count_tokens(blocks: DataFrame, end_id: int, id_bytes: int = 4) -> DataFrame:
    """``file, doc_no, start, n_tokens, complete`` of every document in ``file, block, data`` blocks.

    Ids are little-endian unsigned integers of ``id_bytes`` bytes; ``start``
    counts the ids before the document in its file.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(data.as_buffer(), f"<u{id_bytes}") for data in batch.column(2)]
            ends = [np.flatnonzero(one == end_id) + 1 for one in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(one) for one in ids], pa.int64()),
                 pa.array(ends, pa.list_(pa.int64()))],
                names=["file", "block", "n_ids", "ends"],
            )

    searched = stored(
        blocks.select("file", F.col("block").cast("long").alias("block"), "data").mapInArrow(
            search, "file string, block long, n_ids long, ends array<long>"
        )
    )
    # One small row per block passes through the scan of a file; the ends stay where they are.
    last = F.try_element_at("ends", F.lit(-1))
    small = searched.select("file", "block", "n_ids", F.size("ends").alias("closed"), last.alias("last"))
    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    placed = small.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    scanned = placed.select(
        "file", "block", "base", "closed",
        F.coalesce(F.sum("closed").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.max(F.col("base") + F.col("last")).over(before), F.lit(0)).alias("ended"),
        F.lead("block").over(in_file).isNull().alias("is_last"),
    ).join(searched, ["file", "block"])
    # Where each document stops, in ids from the start of the file; a file that doesn't end with an end id stops there.
    open_end = F.col("is_last") & (F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(-1)) < F.col("n_ids"))
    open_end = open_end & (F.col("base") + F.col("n_ids") > F.col("ended"))
    stops = F.concat("ends", F.when(open_end, F.array("n_ids")).otherwise(F.array().cast("array<long>")))
    return (
        scanned.withColumn("stops", stops)
        .select("*", F.posexplode("stops").alias("at", "stop"))
        .select(
            "file",
            (F.col("docs_before") + F.col("at")).alias("doc_no"),
            F.when(F.col("at") > 0, F.col("base") + F.expr("stops[greatest(at - 1, 0)]")).otherwise(F.col("ended")).alias("start"),
            (F.col("base") + F.col("stop")).alias("stop"),
            (F.col("at") < F.col("closed")).alias("complete"),
        )
        .select("file", "doc_no", "start", (F.col("stop") - F.col("start")).alias("n_tokens"), "complete")
    )


def document_token_counts(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """``doc_id, n_tokens, file, doc_no, start``: write ``docs`` as flat files and count them from the files alone."""
    owners = write_token_files(docs, tokenizer, folder)
    counts = count_tokens(read_token_files(docs.sparkSession, folder), END_ID, id_bytes=2)
    named = owners.select("name", "first", F.posexplode("doc_ids").alias("at", "doc_id")).select(
        "name", (F.col("first") + F.col("at")).alias("doc_no"), "doc_id"
    )
    # Both sides have a row per document; their size can't be told from the files they come from.
    return (
        counts.withColumn("name", F.substring_index("file", "/", -1))
        .join(named.hint("merge"), ["name", "doc_no"])
        .select("doc_id", "n_tokens", F.substring_index("name", ".", 1).alias("file"), "doc_no", "start")
    )
