"""Studies over time: their full history, how long they took, what they tried, and the penalties before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.functions.text import condition_tokens, is_nonblank, month_number, month_prefix, split_keep_empty, strip_white
from trialscope.operators.asof import events_before
from trialscope.operators.counting import top_k_per_group
from trialscope.operators.joins import keep_listed
from trialscope.operators.versions import read_table_or_none
from trialscope.plans.registry import DEFAULT_RELEASE, parent_names, release_rows
from trialscope.schema import MONTHS, REGISTRY_FIELDS
from trialscope.session import stored

# A month label such as 'Nov 2019', and nothing else.
MONTH_LABEL = rf"\A(?:{'|'.join(MONTHS)}) [0-9]{{4}}\z"


def month_index(label: str) -> Column:
    """Months since year 0 of a well-formed month label; NULL for any other text."""
    year = F.substring(F.col(label), 5, 4).cast("int")
    return F.when(F.col(label).rlike(MONTH_LABEL), year * 12 + month_number(month_prefix(label)) - 1)


# ---------------------------------------------------------------- durations

def study_durations(trials: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Per study type, the months from start to completion of the completed studies of a release.

    Rows are counted per type and duration first, so the exact median handles one value per
    different duration, not one per study. Studies that end before they start are only counted.
    """
    completed = release_rows(trials, release).where(F.col("status") == "Completed")
    months = (month_index("completion") - month_index("start")).alias("months")
    counts = completed.select(F.col("type").alias("study_type"), months).where("months IS NOT NULL")
    counts = counts.groupBy("study_type", "months").agg(F.count(F.lit(1)).alias("rows"))
    forward = F.when(F.col("months") >= 0, F.col("months"))
    n = F.coalesce(F.sum(F.when(forward.isNotNull(), F.col("rows"))), F.lit(0))
    return counts.groupBy("study_type").agg(
        n.alias("n"),
        F.try_divide(F.sum(forward * F.col("rows")), n).alias("mean_months"),
        F.percentile(forward, F.lit(0.5), F.col("rows")).alias("median_months"),
        F.coalesce(F.sum(F.when(F.col("months") < 0, F.col("rows"))), F.lit(0)).alias("reversed"),
    )


STUDY_DURATIONS_SQL = """
WITH parsed AS (
  SELECT type, (CAST(substr(completion, 5) AS INTEGER) - CAST(substr(start, 5) AS INTEGER)) * 12
       + list_position(m, substr(completion, 1, 3)) - list_position(m, substr(start, 1, 3)) AS months
  FROM (SELECT *, ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'] AS m FROM trials
        WHERE release = '2021' AND status = 'Completed'
          AND regexp_full_match(start, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
          AND regexp_full_match(completion, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')) AS t)
SELECT type AS study_type, count(*) FILTER (months >= 0) AS n, avg(months) FILTER (months >= 0) AS mean_months,
       median(months) FILTER (months >= 0) AS median_months, count(*) FILTER (months < 0) AS reversed
FROM parsed GROUP BY type
"""


# ---------------------------------------------------------------- conditions and interventions

def condition_intervention_kinds(trials: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Per condition and kind of intervention, the distinct studies of a release that combine them.

    Repeated pieces are removed within each row before its two lists are combined.
    """
    rows = release_rows(trials, release).where(F.col("id").isNotNull())
    conditions = F.array_distinct(F.filter(condition_tokens("conditions"), is_nonblank))
    named = F.filter(split_keep_empty("interventions", ","), lambda piece: piece.contains(":"))
    kinds = F.array_distinct(F.transform(named, lambda piece: strip_white(F.substring_index(piece, ":", 1))))
    return (
        rows.select("id", F.explode(conditions).alias("condition"), F.filter(kinds, lambda kind: kind != "").alias("kinds"))
        .select("id", "condition", F.explode("kinds").alias("kind"))
        .groupBy("condition", "kind")
        .agg(F.count_distinct("id").alias("studies"))
    )


def related_conditions(trials: DataFrame, release: str = DEFAULT_RELEASE, k: int = 5) -> DataFrame:
    """Per condition of a release, the ``k`` conditions that most distinct studies list together with it.

    Each pair of a row's conditions is counted once and turned round afterwards.
    """
    rows = release_rows(trials, release).where(F.col("id").isNotNull())
    listed = F.array_sort(F.array_distinct(F.filter(condition_tokens("conditions"), is_nonblank)))
    pairs = (
        rows.select("id", listed.alias("listed"))
        .select("id", "listed", F.posexplode("listed").alias("at", "condition"))
        .select("id", "condition", F.explode(F.expr("slice(listed, at + 2, size(listed))")).alias("related"))
        .groupBy("condition", "related")
        .agg(F.count_distinct("id").alias("studies"))
    )
    both = pairs.unionByName(pairs.select(F.col("related").alias("condition"), F.col("condition").alias("related"), "studies"))
    return top_k_per_group(both, ["condition"], "related", k, count_name="studies").select("condition", "rank", "related", "studies")


# ---------------------------------------------------------------- months

def running_studies_per_month(current: DataFrame) -> DataFrame:
    """Studies that started, ended and were under way in every month, per study type and without gaps.

    Studies are reduced to counts per month first; the running number is carried along those.
    """
    start, end = month_index("start"), month_index("completion")
    rows = current.select(F.col("type").alias("study_type"), start.alias("start"), end.alias("end")).where("start >= 12 AND end >= start")
    events = rows.groupBy("study_type", "start", "end").agg(F.count(F.lit(1)).alias("n")).select(
        "study_type",
        F.explode(F.array(
            F.struct(F.col("start").alias("month"), F.col("n").alias("started"), F.lit(0).cast("long").alias("ended")),
            F.struct(F.col("end").alias("month"), F.lit(0).cast("long").alias("started"), F.col("n").alias("ended")),
        )).alias("one"),
    ).select("study_type", "one.*")
    months = events.groupBy("study_type").agg(F.sequence(F.min("month"), F.max("month")).alias("months"))
    no_event = months.select("study_type", F.explode("months").alias("month"), *(F.lit(0).cast("long").alias(name) for name in ("started", "ended")))
    counts = events.unionByName(no_event).groupBy("study_type", "month").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("study_type").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.col("started") - F.col("ended")).over(so_far) + F.col("ended")
    first_day = F.make_date(F.expr("month div 12").cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return counts.select("study_type", first_day.alias("month"), "started", "ended", running.alias("running"))


# ---------------------------------------------------------------- penalties before a study

def penalties_before_study(current: DataFrame, violations: DataFrame) -> DataFrame:
    """Per current study of a penalised parent: its start, the latest penalty before it and how many there were.

    Only studies whose start is a well-formed month count. Penalties whose date is missing or
    names no calendar day never precede a study.
    """
    month = month_index("start")
    start = F.make_date(F.expr("try_cast(substr(start, 5, 4) AS int)"), month % 12 + 1, F.lit(1))
    listed = keep_listed(current.where(month.isNotNull() & ~F.col("start").endswith(" 0000")), "sponsor", parent_names(violations))
    studies = listed.select("id", "sponsor", start.alias("start_date"))
    day = F.when(F.col("penalty_date").rlike(r"\A[0-9]{8}\z"), F.expr(
        "try_cast(concat_ws('-', substr(penalty_date, 1, 4), substr(penalty_date, 5, 2), substr(penalty_date, 7, 2)) AS date)"
    ))
    penalties = violations.where("parent_company IS NOT NULL").select(F.col("parent_company").alias("sponsor"), day.alias("start_date"))
    found = events_before(studies, penalties, "sponsor", "start_date")
    return studies.join(found, ["sponsor", "start_date"]).select(
        "id", "sponsor", "start_date", F.col("last_event").alias("last_penalty"), F.col("events").alias("penalties")
    )


# ---------------------------------------------------------------- history

HISTORY_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in REGISTRY_FIELDS]
    + [T.StructField("releases", T.ArrayType(T.StringType())), T.StructField("bucket", T.IntegerType())]
)
HISTORY_BUCKETS = 16


def release_records(trials: DataFrame) -> DataFrame:
    """``release`` and the nine fields: each study's latest record in each release."""
    order = ["loaded_at", "status", "completion", "sponsor", "start", "type", "submission", "conditions", "interventions"]
    best = F.max(F.struct(*order)).alias("best")
    return trials.where("id IS NOT NULL").groupBy("id", "release").agg(best).select(
        "release", "id", *(f"best.{name}" for name in REGISTRY_FIELDS if name != "id")
    )


def extend_history(spark: SparkSession, path: str, trials: DataFrame, buckets: int = HISTORY_BUCKETS) -> None:
    """Add one or more releases to the history table at ``path``.

    A stored row is a record and the successive releases that hold it unchanged. A release
    replaces what the table had of it, so it can be applied again, and one that belongs between
    two others splits the rows that spanned them. ``buckets`` is fixed when the table is first written.
    """
    given = stored(release_records(trials), "records")
    # One short text per release, not per study.
    new = [row[0] for row in trials.select("release").where("release IS NOT NULL").distinct().collect()]
    known = read_table_or_none(spark, f"{path}/rows", HISTORY_SCHEMA)
    names = sorted({*new, *_known_releases(spark, path)})
    records = given
    if known is not None:
        earlier = known.where("id IS NOT NULL").select(F.explode("releases").alias("release"), *REGISTRY_FIELDS)
        records = given.unionByName(earlier.where(~F.col("release").isin(new)))

    place = F.array_position(F.array(*map(F.lit, names)), F.col("release"))
    of_study = Window.partitionBy("id").orderBy("place")
    fields = F.struct(*REGISTRY_FIELDS)
    follows = (F.lag("place").over(of_study) == F.col("place") - 1) & F.lag(fields).over(of_study).eqNullSafe(fields)
    runs = records.where("release IS NOT NULL").withColumn("place", place).withColumn("starts", F.when(follows, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("starts").over(of_study))
    rows = runs.groupBy("run", *REGISTRY_FIELDS).agg(F.sort_array(F.collect_list("release")).alias("releases"))
    # Every bucket gets a row without an id, so that one which lost all its studies is emptied too.
    marks = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    rows = rows.drop("run").withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
    rows = stored(rows.unionByName(marks, allowMissingColumns=True), "history")
    written = rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    written.partitionBy("bucket").parquet(f"{path}/rows")
    spark.createDataFrame([(name,) for name in names], "release string").coalesce(1).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(f"{path}/releases")


def _known_releases(spark: SparkSession, path: str) -> list[str]:
    known = read_table_or_none(spark, f"{path}/releases", T.StructType([T.StructField("release", T.StringType())]))
    return [] if known is None else [row["release"] for row in known.collect()]


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The nine fields, ``from_release``, ``to_release`` and ``is_current`` of every stretch of a study's history."""
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(f"{path}/rows").where("id IS NOT NULL")
    last = max(_known_releases(spark, path), default=None)
    return rows.select(
        *REGISTRY_FIELDS,
        F.get("releases", F.lit(0)).alias("from_release"),
        F.element_at("releases", -1).alias("to_release"),
        (F.element_at("releases", -1) == F.lit(last)).alias("is_current"),
    )
