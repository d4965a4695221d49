"""Mixing sources to target sizes.

The words of each source are laid end to end and cut into blocks of fixed
length; only a source's last block is shorter. The mix is a sequence of slots
in output shards. Each source's slots are dealt to the shards by a multinomial
draw, and a slot finds its block through a pseudorandom permutation of the
source's block numbers, a new one for each pass over the source. No list of
blocks is shuffled: slots and blocks meet in one equi-join, which gives each
shard its blocks with their texts.

A source with a target of 2.4 times its size is thus taken whole twice, and 0.4
of it, spread over all its blocks, a third time. The last slot stops at the word
where the target is reached. All draws come from hashes and fixed seeds, so the
same documents and targets give the same mix.

Words are runs of characters other than ASCII white space. Defined results: a
null or empty text has size 0 and is never taken; a null source is a source of
its own and comes last; repeated rows are documents of their own; without
documents the mix is empty.

Positions are summed in ``BUCKETS`` hash buckets per source and then across the
buckets, so no task handles all documents of a source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StringType

from trialscope.session import stored

BLOCK_WORDS = 512
SHARD_WORDS = 10_000_000
BUCKETS = 4096
MOST_PASSES = 3
WEIGHTS = (1, 2, 3)
SIZE_POWER = 0.9


def text_size(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def _source_key(source: Column) -> Column:
    """A source's name as a join key that is never null."""
    return F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, key, size`` of every document (``doc_id, source, text``); the texts are read here only."""
    return stored(
        docs.select("doc_id", "source", _source_key(F.col("source")).alias("key"), text_size(F.col("text")).alias("size"))
    )


def shared_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """``key, source_size, target``: all words shared among the sources by weight.

    ``weights`` repeat over the sources in code point order, null last. No
    target exceeds ``most`` times its source; what is above is shared again
    among the others by weight. The table has one row per source.
    """
    sources = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # Sources reach their limit in order of limit / weight. Where those before a
    # source are at their limits, the others get `level` words per unit of weight.
    limit = F.col("source_size") * most
    in_order = Window.orderBy(limit / F.col("weight"), "key")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighted.select(
        "*",
        F.row_number().over(in_order).alias("place"),
        (
            (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
            / F.sum("weight").over(onwards)
        ).alias("level"),
    )
    below = F.col("level") <= limit / F.col("weight")
    level = F.min(F.when(below, F.struct("place", "level"))).over(everything)["level"]
    return levels.select("key", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def flattened_targets(sizes: DataFrame, power: float = SIZE_POWER, most: int = MOST_PASSES) -> DataFrame:
    """``key, source_size, target``: shares in proportion to size to the power of ``power``.

    The largest source is taken once and smaller ones more often, up to
    ``most`` times, so every document stays in the mix.
    """
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    largest = F.max("source_size").over(Window.partitionBy())
    passes = F.least(F.lit(float(most)), F.pow(largest / F.greatest("source_size", F.lit(1)), F.lit(1 - power)))
    return sources.select("key", "source_size", (F.col("source_size") * passes).alias("target"))


def _lay_out(sizes: DataFrame) -> DataFrame:
    """Add each document's ``start``, in words, within its source; ``bucket, at`` tell repeated rows apart."""
    bucketed = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)))
    in_bucket = Window.partitionBy("key", "bucket").orderBy("doc_id", "size", *(["text"] if "text" in sizes.columns else []))
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = bucketed.select(
        "*", F.row_number().over(in_bucket).alias("at"), (F.sum("size").over(so_far) - F.col("size")).alias("local")
    )
    totals = bucketed.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("key", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    return placed.join(starts, ["key", "bucket"]).withColumn("start", F.col("base") + F.col("local")).drop("base", "local")


def permuted(index: np.ndarray, n: np.ndarray, seed: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1, chosen by ``seed``, sends each index.

    A Feistel network permutes the next even power of two; indexes it sends
    outside the range go through it again until they are inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(n, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = seed.astype(np.int64).view(np.uint64)
    value, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, key = half[todo], mask[todo], keys[todo]
        left, right = value[todo] >> h, value[todo] & m
        for turn in (3, 2, 1, 0) if inverse else (0, 1, 2, 3):
            if inverse:
                left, right = right ^ (_mixed(left, key, turn) & m), left
            else:
                left, right = right, left ^ (_mixed(right, key, turn) & m)
        value[todo] = (left << h) | right
        todo = todo[value[todo] >= n[todo].astype(np.uint64)]
    return value.astype(np.int64)


def _mixed(x: np.ndarray, key: np.ndarray, turn: int) -> np.ndarray:
    x = (x + key + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


@pandas_udf(ArrayType(LongType()))
def _dealt(seeds: pd.Series, slots: pd.Series, shards: pd.Series) -> pd.Series:
    """Slots of a source in each output shard."""
    return pd.Series(
        [
            np.random.default_rng(seed % 2**63).multinomial(n, np.full(k, 1 / k))
            for seed, n, k in zip(seeds, slots, shards, strict=True)
        ],
        dtype=object,
    )


_SLOTS = "key string, shard long, slot long, block long, words long"


def _find_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The block of each slot, and how many of its words the slot takes."""
    for slots in frames:
        n, size = slots["blocks"].to_numpy(), slots["source_size"].to_numpy()
        taken_before, place = np.divmod(slots["slot"].to_numpy(), n)
        seed = slots["seed"].to_numpy() + taken_before
        block = permuted(place, n, seed)
        length = np.minimum(BLOCK_WORDS, size - block * BLOCK_WORDS)
        # Words of this pass before the slot: all its blocks are full but the source's last.
        short_place = permuted(n - 1, n, seed, inverse=True)
        before = place * BLOCK_WORDS - np.where(place > short_place, n * BLOCK_WORDS - size, 0)
        left = slots["wanted"].to_numpy() - taken_before * size - before
        yield pd.DataFrame(
            {
                "key": slots["key"],
                "shard": slots["shard"],
                "slot": slots["slot"],
                "block": block,
                "words": np.clip(left, 0, length),
            }
        )


def draw_slots(targets: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``key, shard, slot, block, words``: what the mix takes, for ``key, source_size, target`` rows."""
    total = targets.agg(F.sum("target")).first()[0] or 0
    shards = 1 + int(total // shard_words)
    wanted = F.round("target").cast("long")
    sources = targets.where((F.col("source_size") > 0) & (wanted > 0)).select(
        "key",
        "source_size",
        wanted.alias("wanted"),
        F.ceil(F.col("source_size") / BLOCK_WORDS).alias("blocks"),
        F.xxhash64("key").alias("seed"),
    )
    # Room for one more slot: a pass that is cut short may hold the short block. It takes 0 words if not needed.
    rest = F.ceil((F.col("wanted") % F.col("source_size")) / BLOCK_WORDS)
    slots = F.expr("wanted div source_size") * F.col("blocks") + F.when(rest > 0, F.least(rest + 1, "blocks")).otherwise(0)
    dealt = sources.withColumn("dealt", _dealt("seed", slots, F.lit(shards))).select(
        "*", F.posexplode("dealt").alias("shard", "n")
    )
    before = Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.select(
        "key", "source_size", "wanted", "blocks", "seed", F.col("shard").cast("long").alias("shard"), "n",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
    ).where("n > 0")
    return (
        ranges.repartition("key", "shard")
        .select("*", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"))
        .mapInPandas(_find_blocks, _SLOTS)
        .where("words > 0")
    )


@pandas_udf(ArrayType(StringType()))
def _passages(texts: pd.Series, starts: pd.Series) -> pd.Series:
    """Each text cut where a new block begins; ``starts`` counts the words before it in its source."""
    cut = []
    for text, start in zip(texts, starts, strict=True):
        data = (text or "").encode()
        letters = np.frombuffer(data, np.uint8)
        inside = (letters != 32) & ((letters < 9) | (letters > 13))
        words = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        edges = [0, *words[BLOCK_WORDS - start % BLOCK_WORDS :: BLOCK_WORDS].tolist(), len(data)]
        cut.append([data[one:other].decode() for one, other in zip(edges, edges[1:], strict=False)])
    return pd.Series(cut, dtype=object)


def _first_words(text: Column, n: Column) -> Column:
    """The text up to its ``n``-th word."""
    pattern = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), n.cast("string"), F.lit("}"))
    return F.call_function("regexp_extract", text, pattern, F.lit(0))


def _draw_blocks(laid: DataFrame, targets: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``key, shard, slot, block, words, passages`` of the mix, for documents with their ``start``.

    Passages hold their document (``doc_id, bucket, at``), the words before them
    in it (``first_word``), their ``words`` and, if ``laid`` has it, their ``text``.
    """
    has_text = "text" in laid.columns
    filled = laid.where("size > 0")
    first_block = F.expr(f"start div {BLOCK_WORDS}")
    if has_text:
        pieces = filled.select("*", F.posexplode(_passages("text", "start")).alias("nth", "passage"))
    else:
        blocks = F.expr(f"(start + size - 1) div {BLOCK_WORDS}") - first_block
        pieces = filled.select("*", F.explode(F.sequence(F.lit(0).cast("long"), blocks)).alias("nth"))
    pieces = pieces.withColumn("block", first_block + F.col("nth"))
    begin = F.greatest("start", F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    passage = F.struct(
        (begin - F.col("block") * BLOCK_WORDS).alias("place"), "bucket", "at", "doc_id",
        (begin - F.col("start")).alias("first_word"), (end - begin).alias("words"),
        *([F.col("passage").alias("text")] if has_text else []),
    )
    contents = pieces.groupBy("key", "block").agg(F.sort_array(F.collect_list(passage)).alias("passages"))

    def shortened(one: Column) -> Column:
        """The part of a passage that lies in the words its slot takes."""
        left = F.least(one["words"], F.col("words") - one["place"])
        text = F.when(left < one["words"], _first_words(one["text"], left)).otherwise(one["text"]) if has_text else None
        return F.struct(
            one["doc_id"].alias("doc_id"), one["bucket"].alias("bucket"), one["at"].alias("at"),
            one["first_word"].alias("first_word"), left.alias("words"), *([text.alias("text")] if has_text else []),
        )

    taken = F.transform(F.filter("passages", lambda one: one["place"] < F.col("words")), shortened)
    # There are as many slots as blocks. Stored, their size is known, so Spark doesn't take them for a small table.
    return stored(draw_slots(targets, shard_words)).join(contents, ["key", "block"]).select(
        "key", "shard", "slot", "block", "words", taken.alias("passages")
    )


def mixed_blocks(docs: DataFrame, targets: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``shard, source, slot, block, words, passages``: the blocks of the mix with their texts.

    ``docs`` has ``doc_id, source, text``. ``slot`` numbers a source's blocks in
    the order they are taken. A block's ``passages`` (``doc_id, first_word, words,
    text``) are in order, with the white space they had.
    """
    sized = docs.select(
        "doc_id", _source_key(F.col("source")).alias("key"), text_size(F.col("text")).alias("size"), "text"
    )
    passages = F.transform("passages", lambda one: F.struct(*(one[name].alias(name) for name in ("doc_id", "first_word", "words", "text"))))
    return _draw_blocks(_lay_out(sized), stored(targets), shard_words).select(
        "shard", F.when(F.col("key") != "", F.expr("substring(key, 2)")).alias("source"), "slot", "block", "words",
        passages.alias("passages"),
    )


def mix(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` for every row of ``document_sizes``.

    ``taken`` counts the words that the mixed blocks hold of the document,
    repeats included; ``copies`` how often they hold its first word.
    """
    targets = stored(targets)
    laid = _lay_out(sizes)
    taken = (
        _draw_blocks(laid, targets)
        .select("key", F.explode("passages").alias("one"))
        .groupBy("key", "one.bucket", "one.at")
        .agg(F.sum("one.words").alias("taken"), F.count_if(F.col("one.first_word") == 0).alias("copies"))
    )
    counted = laid.join(taken, ["key", "bucket", "at"], "left").join(targets, "key")
    return counted.select(
        "doc_id", "size", "source_size", "target",
        *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("taken", "copies")),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix takes of every document, with sources that weigh 1, 2, 3 in turn."""
    sizes = document_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mix(sizes, shared_targets(sizes)).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents, small sources repeated, with the columns they came with.

    A document comes whole, once for each time the mix takes its first word;
    documents without words stay. Rows that share a doc_id are repeated alike.
    """
    sizes = document_sizes(docs)
    copies = (
        mix(sizes, flattened_targets(sizes))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.greatest(F.max("copies"), F.lit(1)).alias("_copies"))
    )
    return (
        docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
        .select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy"))
        .select(*docs.columns)
    )
