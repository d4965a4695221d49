"""Resolving chains of ownership links with distributed pointer jumping.

Every name has at most one owner (a functional graph); a name without an
owner is treated as owning itself, so every walk ends on a cycle (a
self-loop for a top-level owner). The answer for a name is the smallest name
on the cycle its walk reaches, and the number of steps until that name is
first reached.

Two phases of joins, each iteration a self-join of a table with one row per
name, checkpointed so the plan stays flat:

1. Doubling. Level j holds, per name x, the name 2^j steps ahead and the
   smallest name among the 2^j names from x onwards. After
   ``bit_length(owned names + 1)`` levels the name ahead is on x's cycle and
   the window from it covers the whole cycle, which gives the cycle's
   smallest name.
2. Ranking. With the cycle cut at its smallest name, every name's walk ends
   there; pointer jumping with summed step counts gives the distance in
   O(log depth) iterations.

Nothing is collected to the driver except the count of names with an owner
and per-iteration counts of unfinished rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.session import checkpointed


def owner_table(names: DataFrame, links: DataFrame) -> DataFrame:
    """``name, nxt``: each name's owner (smallest linked parent), or itself when it has none.

    ``names`` has a ``name`` column; ``links`` has ``child, parent``.
    """
    owners = links.groupBy(F.col("child").alias("name")).agg(F.min("parent").alias("owner"))
    return names.join(owners, "name", "left").select("name", F.coalesce("owner", "name").alias("nxt"))


def cycle_minimum(step: DataFrame) -> DataFrame:
    """``name, root``: the smallest name on the cycle each name's walk reaches."""
    # A walk visits at most (names with an owner) + 1 distinct names before it
    # reaches a top-level owner or repeats, so 2^levels above that bound covers
    # every tail and every cycle.
    owned = step.where(F.col("nxt") != F.col("name")).count()
    levels = max(1, int(owned + 1).bit_length())
    level = checkpointed(step.select("name", "nxt", F.col("name").alias("mn")))
    for _ in range(levels):
        ahead = level.select(F.col("name").alias("a_name"), F.col("nxt").alias("a_nxt"), F.col("mn").alias("a_mn"))
        level = checkpointed(
            level.join(ahead, level["nxt"] == ahead["a_name"]).select(
                "name", F.col("a_nxt").alias("nxt"), F.least("mn", "a_mn").alias("mn")
            )
        )
    on_cycle = level.select(F.col("name").alias("c_name"), F.col("mn").alias("root"))
    return level.join(on_cycle, level["nxt"] == on_cycle["c_name"]).select("name", "root")


def distance_to_root(step: DataFrame, roots: DataFrame) -> DataFrame:
    """``name, root, hops``: steps from each name until its root is first reached."""
    cut = step.join(roots, "name").select(
        "name",
        "root",
        F.when(F.col("name") == F.col("root"), F.col("name")).otherwise(F.col("nxt")).alias("ptr"),
        F.when(F.col("name") == F.col("root"), F.lit(0)).otherwise(F.lit(1)).alias("hops"),
    )
    state = checkpointed(cut)
    while state.where(F.col("ptr") != F.col("root")).limit(1).count() > 0:
        ahead = state.select(F.col("name").alias("a_name"), F.col("ptr").alias("a_ptr"), F.col("hops").alias("a_hops"))
        state = checkpointed(
            state.join(ahead, state["ptr"] == ahead["a_name"]).select(
                "name",
                "root",
                F.col("a_ptr").alias("ptr"),
                (F.col("hops") + F.col("a_hops")).alias("hops"),
            )
        )
    return state.select("name", "root", "hops")


def resolve_owners(names: DataFrame, links: DataFrame) -> DataFrame:
    """``name, root, hops`` for every name, following ``child -> parent`` links."""
    step = checkpointed(owner_table(names, links))
    return distance_to_root(step, cycle_minimum(step))
