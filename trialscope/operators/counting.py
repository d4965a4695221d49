"""Frequency tables and top-k selection.

Counts are hash aggregations with a partial (map-side) phase, so a key that
holds a large share of all rows is collapsed to one row per task before the
shuffle. Top-k over a global order is a ``TakeOrderedAndProject`` (each task
keeps k rows); top-k per group uses ``row_number() <= k``, which Spark turns
into a partial group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequencies(df: DataFrame, keys: Sequence[str | Column], count_name: str = "n") -> DataFrame:
    """Rows per distinct key combination; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def count_order(count_name: str, key: str, key_ascending: bool = True) -> list[Column]:
    """Count descending, then the key, NULLs last: the library's ranking order."""
    key_col = F.col(key).asc_nulls_last() if key_ascending else F.col(key).desc_nulls_last()
    return [F.col(count_name).desc(), key_col]


def top_k(counts: DataFrame, key: str, k: int, count_name: str = "n") -> DataFrame:
    """The k largest groups by count; ties at the cut go to the smaller key, NULL last."""
    return counts.orderBy(*count_order(count_name, key)).limit(k)


def top_k_per_group(
    counts: DataFrame,
    group: Sequence[str],
    key: str,
    k: int,
    count_name: str = "n",
    rank_name: str = "rank",
) -> DataFrame:
    """The k largest rows of every group, ranked 1..k by count then key."""
    window = Window.partitionBy(*group).orderBy(*count_order(count_name, key))
    ranked = counts.withColumn(rank_name, F.row_number().over(window))
    return ranked.where(F.col(rank_name) <= k)


def tally(rows: DataFrame, labels: Mapping[str, Column], keys: Sequence[str] = ()) -> DataFrame:
    """``keys, analysis, label, n``: several frequency tables from one pass over the rows.

    ``labels`` gives, for each analysis, the array of labels a row counts for; a null or
    empty array counts for none, a null label is a label of its own.
    """

    def named(analysis: str, found: Column) -> Column:
        one = lambda label: F.struct(F.lit(analysis).alias("analysis"), label.alias("label"))
        return F.transform(F.coalesce(found, F.array().cast("array<string>")), one)

    pairs = [named(analysis, found) for analysis, found in labels.items()]
    return rows.select(*keys, F.explode(F.concat(*pairs)).alias("one")).groupBy(*keys, "one.analysis", "one.label").agg(
        F.count(F.lit(1)).alias("n")
    )
