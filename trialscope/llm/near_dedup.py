"""Near-duplicate documents: similarity of at least 0.8 over five-word shingles, counted with repeats.

1. Each text gets a BagMinHash signature, an unbiased sketch of the weighted
   Jaccard similarity. Texts with equal shingles are copies and form one node.
2. Signatures are cut into bands; nodes that share a band meet in a bucket. With
   32 bands of 6 registers, a pair of similarity 0.8 meets with a probability of
   99.99 %.
3. In each bucket all nodes are compared with the smallest one only, by their
   exact shingle overlap. Links that hold form groups.
4. Where a bucket still holds nodes of several groups, the nodes outside its
   largest group are compared with that group's most typical node, and then with
   all nodes of other groups in the bucket. Shingles that no other node has bound
   the overlap a node can reach; pairs that can't be similar are left out. So
   every pair that meets is compared, or known to be in one group already, or
   proven to differ, and a large group of near copies costs a few comparisons per
   member, not all pairs.

Defined results: the class of a document is the smallest doc_id in its group, and
that document stays. Null and empty texts, and texts without letters or digits,
are copies of each other. Repeated rows are copies: one of them stays. No
documents, no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.shingles import fingerprints, mixed, numbered_shingles, shingle_hashes, weighted_signatures
from trialscope.llm.texts import with_text_results
from trialscope.session import stored

SIMILARITY = 0.8
BANDS, ROWS = 32, 6
# Copies of one text are spread over this many join keys.
SALTS = 64


def _sign(texts: list[str]) -> dict[str, list]:
    hashes, sizes = shingle_hashes(texts)
    times = weighted_signatures(hashes, sizes, BANDS * ROWS).view(np.uint64).reshape(len(texts), BANDS, ROWS)
    buckets = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(texts), 1), np.uint64)
    for row in range(ROWS):
        buckets = mixed(buckets * np.uint64(31) + times[:, :, row])
    kept = [list(own) if size else [] for own, size in zip(buckets.view(np.int64), sizes, strict=True)]
    return {"node": fingerprints(hashes, sizes), "buckets": kept}


def _shingle_sets(texts: list[str]) -> dict[str, list]:
    return {"shingles": numbered_shingles(texts)}


def _salted(answers: DataFrame) -> DataFrame:
    return answers.select("*", F.explode("salts").alias("salt")).drop("salts")


def _contracted(links: DataFrame) -> DataFrame:
    """``a, b`` links, b the smaller node, that connect the same nodes in fewer steps.

    Every node's larger neighbours are linked to its smallest neighbour, then its
    smaller neighbours likewise. Links of one node are spread over several join keys,
    since the centre of a large group has very many.
    """
    salt = F.pmod(F.xxhash64("b"), F.lit(SALTS)).alias("salt")
    both = links.select("a", "b").union(links.select("b", "a")).select("*", salt)
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"), F.collect_set("salt").alias("salts"))
    large = both.where("b > a").join(_salted(smallest), ["a", "salt"]).select(F.col("b").alias("a"), F.col("root").alias("b"))
    large = large.where("a > b")
    least = large.groupBy("a").agg(F.min("b").alias("root"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(least)
    return stored(small.where("a > b"))


def _nearest_roots(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node each node is linked to; nodes without a smaller one are left out."""
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each other linked node is connected to, for ``a, b`` links."""
    pairs, state = links, None
    while True:
        pairs = _contracted(pairs)
        found = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return _nearest_roots(pairs)
        state = found


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``a, b`` pairs whose exact similarity is at least ``SIMILARITY``; ``sets`` has ``node, shingles``."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(shared >= SIMILARITY * (F.size("left") + F.size("right") - shared))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, copies, class_id, class_size, kept``, for ``doc_id, text`` documents.

    One row per distinct document; ``copies`` tells how often it was given, and
    ``text_key`` tells apart different texts that share a doc_id.
    """
    docs = docs.select("doc_id", "text")
    signed = with_text_results(
        docs.select("*", _text_key(F.col("text")).alias("text_key")),
        "node binary, buckets array<long>",
        _sign,
        carry=["doc_id", "text_key"],
    )
    members = stored(
        signed.groupBy("node", "doc_id", "text_key")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("buckets").alias("buckets"))
        .withColumn("salt", F.pmod(F.hash("doc_id", "text_key"), F.lit(SALTS)))
    )
    nodes = members.groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"),
        F.sum("copies").alias("size"),
        F.collect_set("salt").alias("salts"),
    )
    nodes = stored(nodes)
    firsts = nodes.select("node", F.col("first.doc_id").alias("doc_id"), F.col("first.text_key").alias("text_key"))
    is_first = (
        (members["node"] == firsts["node"])
        & members["doc_id"].eqNullSafe(firsts["doc_id"])
        & (members["text_key"] == firsts["text_key"])
    )
    own = stored(members.join(firsts, is_first).select(members["node"], "buckets"))
    own_buckets = own.select("node", F.explode("buckets").alias("bucket"))
    leaders = stored(
        own_buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    ).select("bucket", "leader")
    met = stored(own_buckets.join(leaders, "bucket"))
    named = nodes.join(met.select("node").distinct(), "node").select("node", "first")
    texts = (
        docs.select(F.struct("doc_id", _text_key(F.col("text")).alias("text_key")).alias("first"), "text")
        .join(named, "first")
        .dropDuplicates(["node"])
    )
    sets = stored(with_text_results(texts, "shingles array<long>", _shingle_sets, carry=["node"]))

    tried = stored(met.where("node > leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct())
    # Between the searches, nearly complete groups do: they only save comparisons.
    links = _contracted(stored(_similar(tried, sets)))
    undecided = _undecided(met, _nearest_roots(links))
    if not undecided.isEmpty():
        limits = stored(_overlap_limits(undecided, sets).join(own, "node"))
        pairs = stored(_pairs_with_typical(undecided.join(limits, "node")).join(tried, ["a", "b"], "left_anti"))
        tried = tried.union(pairs)
        links = _contracted(links.union(stored(_similar(pairs, sets))))
        undecided = _undecided(met, _nearest_roots(links))
        pairs = _pairs_between_groups(undecided.join(limits, "node")).join(tried, ["a", "b"], "left_anti")
        links = links.union(stored(_similar(pairs, sets)))
    groups = linked_groups(links)

    rooted = nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = rooted.groupBy("root").agg(F.min("first").alias("keeper"), F.sum("size").alias("class_size"))
    answers = _salted(rooted.join(classes, "root").select("node", "salts", "keeper", "class_size"))
    return members.join(answers, ["node", "salt"]).select(
        "doc_id",
        "text_key",
        "copies",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        F.struct("doc_id", "text_key").eqNullSafe(F.col("keeper")).alias("kept"),
    )


def _undecided(met: DataFrame, groups: DataFrame) -> DataFrame:
    """``bucket, node, root, largest`` for buckets whose nodes are in several groups.

    ``largest`` is the group with most nodes in the bucket.
    """
    placed = met.join(groups, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    sizes = placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("bucket").agg(
        F.max_by("root", F.struct("n", "root")).alias("largest"), F.count(F.lit(1)).alias("groups"), F.sum("n").alias("nodes")
    )
    # Two nodes in two groups have been compared with each other already.
    return stored(placed.join(largest.where("groups > 1 AND nodes > 2").select("bucket", "largest"), "bucket"))


def _overlap_limits(undecided: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, n, most``: a node's shingles, and how many of them any other undecided node has."""
    own = sets.join(undecided.select("node").distinct(), "node", "left_semi")
    alone = (
        own.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("nodes"))
        .where("nodes = 1")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("alone"))
    )
    n = F.size("shingles")
    return own.join(alone, "node", "left").select("node", n.alias("n"), (n - F.coalesce("alone", F.lit(0))).alias("most"))


def _can_be_similar(one: str, other: str) -> Column:
    """Whether two nodes can share enough shingles, going by ``n`` and ``most`` of both."""
    shared = F.least(f"{one}.most", f"{other}.most")
    return shared >= SIMILARITY * (F.col(f"{one}.n") + F.col(f"{other}.n") - shared)


def _pairs_with_typical(undecided: DataFrame) -> DataFrame:
    """Nodes outside their bucket's largest group, each with the node of that group that shares most of its shingles."""
    typical = undecided.where("root = largest").groupBy("bucket").agg(
        F.max_by(F.struct("node", "n", "most"), F.struct(F.col("most") / F.col("n"), "node")).alias("typical")
    )
    outside = undecided.where("root != largest").select("bucket", F.struct("node", "n", "most").alias("one"))
    return outside.join(typical, "bucket").where(_can_be_similar("one", "typical")).select(*_ordered("one", "typical")).distinct()


def _pairs_between_groups(undecided: DataFrame) -> DataFrame:
    """Nodes outside their bucket's largest group, each with all nodes of other groups that it can be similar to."""
    fields = F.struct("node", "n", "most", "root", "buckets")
    outside = undecided.where("root != largest").select("bucket", fields.alias("one"))
    others = undecided.select("bucket", fields.alias("other"))
    # A pair that meets in several buckets is taken in the first of them.
    first_meeting = F.col("bucket") == F.array_min(F.array_intersect("one.buckets", "other.buckets"))
    return (
        outside.join(others, "bucket")
        .where((F.col("one.root") != F.col("other.root")) & _can_be_similar("one", "other") & first_meeting)
        .select(*_ordered("one", "other"))
        .distinct()
    )


def _ordered(one: str, other: str) -> list[Column]:
    return [F.greatest(f"{one}.node", f"{other}.node").alias("a"), F.least(f"{one}.node", f"{other}.node").alias("b")]


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, its size, and whether the document stays."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id", "class_id", "class_size", "kept", F.explode(F.expr("sequence(1L, copies)")).alias("copy")
    ).select("doc_id", "class_id", "class_size", (F.col("kept") & (F.col("copy") == 1)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, with the columns it came with."""
    kept = stored(near_duplicates(docs).where("kept").select(F.struct("doc_id", "text_key").alias("_document"), "copies"))
    keyed = docs.withColumn("_document", F.struct("doc_id", _text_key(F.col("text")).alias("text_key")))
    once = keyed.join(kept.where("copies = 1"), "_document", "left_semi")
    repeated = kept.where("copies > 1")
    if not repeated.isEmpty():
        once = once.union(keyed.join(repeated, "_document", "left_semi").dropDuplicates(["_document"]))
    return once.select(*docs.columns)
