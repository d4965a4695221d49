"""Exclusion and matching joins between registry sponsors and penalty parents.

No side is hinted for broadcast unless its size is fixed. The parent list
grows with the penalty table, so the planner decides: a broadcast hash join
when the statistics (or, under adaptive execution, the measured shuffle size)
are under the broadcast threshold, otherwise a sort-merge join whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str | Column, name: str = "key") -> DataFrame:
    """Distinct non-NULL values of one column, as a single column ``name``."""
    col = F.col(key) if isinstance(key, str) else key
    return df.select(col.alias(name)).where(F.col(name).isNotNull()).distinct()


def exclude_listed(
    left: DataFrame,
    left_key: str,
    listed: DataFrame,
    listed_key: str = "key",
    broadcast: bool = False,
) -> DataFrame:
    """Rows of ``left`` whose key equals no value of ``listed``.

    A NULL left key never matches, so such rows stay; callers that want them
    gone filter first. Duplicates in ``listed`` change nothing. With
    ``broadcast`` the listed keys are shipped to every task when a count
    confirms they are few (see :func:`broadcast_if_small`), so the left side
    is never shuffled.
    """
    if broadcast:
        listed = broadcast_if_small(listed)
    return left.join(listed, left[left_key] == listed[listed_key], "left_anti")


def keep_listed(left: DataFrame, left_key: str, listed: DataFrame, listed_key: str = "key") -> DataFrame:
    """Rows of ``left`` whose key equals some value of ``listed``."""
    return left.join(listed, left[left_key] == listed[listed_key], "left_semi")


# Largest row count of a per-file or per-archive table that is shipped to
# every task; beyond it joins shuffle instead.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, rows_of: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap however
    large the table is. ``rows_of`` may give a narrower DataFrame with the
    same number of rows (for example only the key column), so the check
    reads fewer columns. Above the limit the join is left to the planner
    (a sort-merge join whose skewed partitions adaptive execution splits).
    """
    counted = rows_of if rows_of is not None else df
    if counted.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
