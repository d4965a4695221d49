"""Looking up the latest event before a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def events_before(asked: DataFrame, events: DataFrame, key: str, date: str) -> DataFrame:
    """For every distinct ``key, date`` of ``asked``: ``last_event`` before that date and the number of ``events``.

    ``events`` has ``key, date`` too. Both sides are reduced to one row per key and date
    first, then laid on one time line per key, along which counts and dates are carried forward. So
    no row is multiplied, and a key costs as much as it has different dates.
    """
    counted = events.where(F.col(date).isNotNull()).groupBy(key, date).agg(F.count(F.lit(1)).alias("n"))
    line = counted.unionByName(asked.select(key, date).distinct().withColumn("n", F.lit(0).cast("long")))
    day = F.datediff(F.col(date), F.lit("1970-01-01"))
    earlier = Window.partitionBy(key).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    carried = line.select(
        key,
        date,
        (F.col("n") == 0).alias("is_asked"),
        F.max(F.when(F.col("n") > 0, F.col(date))).over(earlier).alias("last_event"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("events"),
    )
    return carried.where("is_asked").drop("is_asked")
