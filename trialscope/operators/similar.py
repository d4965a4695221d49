"""Names one typing error apart, found by equality joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one(name: str, with_place: bool) -> Column:
    """A hash of the name without each of its characters in turn, and of the place it is missing at."""

    def shortened(place: Column) -> Column:
        left = F.concat(F.substring(F.col(name), F.lit(1), place - 1), F.substring(F.col(name), place + 1, F.length(name)))
        return F.xxhash64(left, place) if with_place else F.xxhash64(left)

    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, shortened))


def one_edit_apart(names: DataFrame, name: str = "name") -> DataFrame:
    """``name_a, name_b``: all pairs of distinct names that one inserted, deleted or replaced character turns into each other.

    Two names of one length that differ in one place are equal without the character
    there; the longer of two others is equal to the shorter without one character. So
    equal hashes bring all such pairs together, and no others but by chance, which the edit
    distance rules out. Each pair comes once, the smaller name first.

    Both sides of each join are shuffled: there is a key for every character of every name,
    many times what the planner expects from the size of the names, so none may be broadcast.
    """
    own = names.select(F.col(name).alias("one"))
    replaced = own.select("one", F.explode(_without_one("one", True)).alias("key"))
    deleted = own.select("one", F.explode(_without_one("one", False)).alias("key"))
    whole = own.select(F.col("one").alias("other"), F.xxhash64("one").alias("key"))
    pairs = (
        replaced.join(replaced.withColumnRenamed("one", "other").hint("merge"), "key").where("one < other")
        .unionByName(deleted.join(whole.hint("merge"), "key"))
        .where(F.levenshtein("one", "other", 1) == 1)
    )
    return pairs.select(F.least("one", "other").alias("name_a"), F.greatest("one", "other").alias("name_b"))
