"""Comparisons across yearly releases and data-quality checks of the registry.

Distinct counts over whole records group by the record columns first (which
also collapses exact repeats map-side) and count groups second, so no
single task ever holds one release's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.text import is_nonblank, month_number, month_prefix, strip_white
from trialscope.operators.counting import frequencies, top_k_per_group
from trialscope.plans.registry import (
    DEFAULT_RELEASE,
    DEFAULT_YEAR,
    PY_WHITESPACE,
    condition_occurrences,
    release_rows,
)
from trialscope.schema import MONTHS, REGISTRY_FIELDS, TRIALS_COLUMNS
from trialscope.sources.staging import dataset_release


def studies_per_release(trials: DataFrame) -> DataFrame:
    """Rows, distinct non-NULL ids and distinct records per release."""
    records = trials.groupBy("release", *REGISTRY_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return records.groupBy("release").agg(
        F.sum("copies").alias("rows"),
        F.count_distinct("id").alias("studies"),
        F.count(F.lit(1)).alias("records"),
    )


def type_frequencies_per_release(trials: DataFrame) -> DataFrame:
    """Rows per (release, study type), the missing type as its own group."""
    return frequencies(trials.select("release", F.col("type").alias("study_type")), ["release", "study_type"])


def status_type_counts(trials: DataFrame) -> DataFrame:
    """Rows per (release, status, study type), NULLs as values."""
    return frequencies(
        trials.select("release", "status", F.col("type").alias("study_type")),
        ["release", "status", "study_type"],
    )


def completed_by_month_per_release(trials: DataFrame, status: str = "Completed") -> DataFrame:
    """Rows per release and completion month, the year being the row's own release."""
    rows = trials.where((F.col("status") == status) & F.col("completion").endswith(F.col("release")))
    counts = frequencies(rows.select("release", month_prefix("completion").alias("month")), ["release", "month"])
    return counts.select("release", month_number("month").alias("month_no"), "month", "n")


def completion_month_status_matrix(
    trials: DataFrame, release: str = DEFAULT_RELEASE, year: str = DEFAULT_YEAR
) -> DataFrame:
    """Rows per status and recognised completion month of one year."""
    rows = release_rows(trials, release).where(F.col("completion").endswith(year))
    keyed = rows.select("status", month_number(month_prefix("completion")).alias("month_no"))
    return frequencies(keyed.where(F.col("month_no").isNotNull()), ["status", "month_no"])


# A well-formed completion label: a month abbreviation, one space, four ASCII digits.
WELL_FORMED_COMPLETION = r"^(?:" + "|".join(MONTHS) + r") [0-9]{4}\z"


def completion_label_audit(trials: DataFrame) -> DataFrame:
    """Per release, completion labels (NULL included) that are not ``Mon YYYY``, with rows."""
    bad = trials.where(~F.coalesce(F.col("completion").rlike(WELL_FORMED_COMPLETION), F.lit(False)))
    return frequencies(bad.select("release", "completion"), ["release", "completion"])


def duplicate_study_ids(trials: DataFrame) -> DataFrame:
    """Ids that occur more than once within a release, with rows and distinct versions."""
    versions = (
        trials.where(F.col("id").isNotNull())
        .groupBy("release", *REGISTRY_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = versions.groupBy("release", "id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("rows") >= 2)


def duplicate_records(trials: DataFrame) -> DataFrame:
    """Per release: rows, distinct rows over all twelve columns, and the surplus."""
    distinct_rows = trials.groupBy(*TRIALS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy("release").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("surplus"),
    )


def late_rows_per_release(trials: DataFrame) -> DataFrame:
    """Rows landed on or after February 1 of the year after their release, and the latest landing."""
    deadline = F.make_timestamp(
        F.col("release").try_cast("int") + 1, F.lit(2), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    return trials.groupBy("release").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("loaded_at") >= deadline, 1)).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded"),
    )


def release_versions(trials: DataFrame) -> DataFrame:
    """One version per (id, release): latest loaded_at, then greatest status, completion, sponsor.

    A max over a struct picks the winner in one aggregation with a map-side
    phase; NULL fields order lowest.
    """
    best = F.max(F.struct("loaded_at", "status", "completion", "sponsor"))
    return (
        trials.where(F.col("id").isNotNull())
        .groupBy("id", "release")
        .agg(best.alias("v"))
        .select("id", "release", F.col("v.status").alias("status"))
    )


def study_status_changes(trials: DataFrame) -> DataFrame:
    """Status transitions of studies between consecutive releases in which they appear."""
    versions = release_versions(trials)
    window = Window.partitionBy("id").orderBy("release")
    paired = versions.select(
        F.col("release").alias("from_release"),
        F.lead("release").over(window).alias("to_release"),
        F.col("status").alias("from_status"),
        F.lead("status").over(window).alias("to_status"),
    ).where(F.col("to_release").isNotNull())
    return frequencies(paired, ["from_release", "to_release", "from_status", "to_status"])


def condition_frequencies(trials: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Every condition token of a release with occurrences and distinct non-NULL study ids."""
    tokens = condition_occurrences(release_rows(trials, release).select("id", "conditions"), keep=("id",))
    return tokens.groupBy("condition").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("studies")
    )


def top_conditions_per_type(trials: DataFrame, release: str = DEFAULT_RELEASE, k: int = 5) -> DataFrame:
    """The k most frequent non-blank condition tokens within each study type."""
    tokens = condition_occurrences(
        release_rows(trials, release).select(F.col("type").alias("study_type"), "conditions"),
        drop_blank=True,
        keep=("study_type",),
    )
    counts = frequencies(tokens, ["study_type", "condition"])
    ranked = top_k_per_group(counts, ["study_type"], "condition", k)
    return ranked.select("study_type", "rank", "condition", "n")


def completion_year_trend(trials: DataFrame) -> DataFrame:
    """Completed and terminated rows per release and completion year (the label's last four digits)."""
    year = F.nullif(F.regexp_extract("completion", r"([0-9]{4})\z", 1), F.lit(""))
    rows = trials.where(F.col("status").isin("Completed", "Terminated"))
    return rows.groupBy("release", year.alias("year")).agg(
        F.count(F.when(F.col("status") == "Completed", 1)).alias("completed"),
        F.count(F.when(F.col("status") == "Terminated", 1)).alias("terminated"),
    )


def condition_tokens_normalized(trials: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Condition tokens of a release without outer white space and in lower case, next to their raw spellings.

    ``top_spelling`` is the raw token with most occurrences, ties to the smaller one.
    """
    raw = frequencies(condition_occurrences(release_rows(trials, release).select("conditions")), ["condition"], "n")
    best = F.max_by(F.struct(F.col("condition").alias("spelling"), "n"), F.struct("n", "precedence"))
    # Of equally frequent tokens the smaller one counts, so the order of tokens is turned round.
    order = Window.partitionBy("normal", "n").orderBy(F.desc("condition"))
    ranked = raw.withColumn("normal", F.lower(strip_white("condition"))).withColumn("precedence", F.row_number().over(order))
    return ranked.groupBy("normal").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("spellings"), best.alias("best")).select(
        F.col("normal").alias("condition"), "n", "spellings",
        F.col("best.spelling").alias("top_spelling"), F.col("best.n").alias("top_n"),
    )


def release_column_profile(trials: DataFrame) -> DataFrame:
    """Per release and registry field: missing, blank and padded values, distinct ones and the most frequent one.

    Equal values are counted first, so each is looked at once, however many rows have it.
    """
    fields = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")) for name in REGISTRY_FIELDS))
    values = trials.select("release", F.explode(fields).alias("one")).groupBy("release", "one.column_name", "one.value")
    counts = values.agg(F.count(F.lit(1)).alias("rows")).withColumn("stripped", strip_white("value"))

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("rows")).alias("rows"), "value")))
    return counts.groupBy("release", "column_name").agg(
        F.sum("rows").alias("n"),
        rows_where(F.col("value").isNull()).alias("nulls"),
        rows_where(F.col("stripped") == "").alias("blank"),
        rows_where((F.col("stripped") != "") & (F.col("stripped") != F.col("value"))).alias("padded"),
        F.count("value").alias("distinct_values"),
        top["value"].alias("top_value"),
        F.coalesce(-top["rows"], F.lit(0)).alias("top_n"),
    )


def archive_load_audit(staged: DataFrame, trials: DataFrame) -> DataFrame:
    """Studies whose archived and published records of a release differ, and how.

    Records are compared by a digest of their nine fields, so only digests are shuffled. Each
    digest of a study is reduced to one row that tells which sides have it; a study differs if one
    side alone has any.
    """

    def records(rows: DataFrame, release: Column, side: str) -> DataFrame:
        # JSON keeps field boundaries and leaves out NULL fields.
        fields = F.struct(*(F.nullif(F.col(name), F.lit("")).alias(name) for name in REGISTRY_FIELDS))
        return rows.where("id IS NOT NULL").select(
            release.alias("release"), "id", F.sha2(F.to_json(fields), 256).alias("record"),
            *(F.lit(side == one).alias(one) for one in ("archived", "published")),
        )

    both = records(staged, dataset_release(F.col("dataset")), "archived").unionByName(records(trials, F.col("release"), "published"))
    found = both.groupBy("release", "id", "record").agg(F.bool_or("archived").alias("archived"), F.bool_or("published").alias("published"))
    counts = found.groupBy("release", "id").agg(
        F.count_if("archived").alias("archived"), F.count_if("published").alias("published"),
        F.count_if(F.col("archived") != F.col("published")).alias("single"),
    )
    finding = F.when(F.col("published") == 0, "not_published").when(F.col("archived") == 0, "not_archived").otherwise("differs")
    return counts.where("single > 0").select("release", "id", "archived", "published", finding.alias("finding"))



STUDIES_PER_RELEASE_SQL = """
SELECT t.release, t.rows, t.studies, r.records FROM
  (SELECT release, count(*) AS rows, count(DISTINCT id) AS studies FROM trials GROUP BY release) AS t
JOIN
  (SELECT release, count(*) AS records FROM
     (SELECT DISTINCT release, id, sponsor, status, start, completion, type, submission, conditions, interventions
      FROM trials) AS d GROUP BY release) AS r
ON t.release = r.release
"""

TYPE_FREQUENCIES_PER_RELEASE_SQL = """
SELECT release, type AS study_type, count(*) AS n FROM trials GROUP BY release, type
"""

STATUS_TYPE_COUNTS_SQL = """
SELECT release, status, type AS study_type, count(*) AS n FROM trials GROUP BY release, status, type
"""

_MONTH_LIST_SQL = "[" + ", ".join(f"'{m}'" for m in MONTHS) + "]"
_MONTH_NO_SQL = f"CAST(list_position({_MONTH_LIST_SQL}, substr(completion, 1, 3)) AS INTEGER)"

COMPLETED_BY_MONTH_PER_RELEASE_SQL = f"""
SELECT release, {_MONTH_NO_SQL} AS month_no, substr(completion, 1, 3) AS month, count(*) AS n
FROM trials WHERE status = 'Completed' AND ends_with(completion, release)
GROUP BY release, 2, 3
"""

COMPLETION_MONTH_STATUS_MATRIX_SQL = f"""
SELECT status, month_no, count(*) AS n FROM (
  SELECT status, {_MONTH_NO_SQL} AS month_no FROM trials
  WHERE release = '2021' AND ends_with(completion, '2021')) AS t
WHERE month_no IS NOT NULL GROUP BY status, month_no
"""

COMPLETION_LABEL_AUDIT_SQL = """
SELECT release, completion, count(*) AS n FROM trials
WHERE completion IS NULL
   OR NOT regexp_full_match(completion, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
GROUP BY release, completion
"""

DUPLICATE_STUDY_IDS_SQL = """
SELECT release, id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions FROM (
  SELECT release, id, sponsor, status, start, completion, type, submission, conditions, interventions,
         count(*) AS copies
  FROM trials WHERE id IS NOT NULL
  GROUP BY release, id, sponsor, status, start, completion, type, submission, conditions, interventions) AS v
GROUP BY release, id HAVING sum(copies) >= 2
"""

DUPLICATE_RECORDS_SQL = """
SELECT release, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS surplus FROM (
  SELECT release, count(*) AS copies FROM trials
  GROUP BY id, sponsor, status, start, completion, type, submission, conditions, interventions,
           release, source_file, loaded_at) AS d
GROUP BY release
"""

LATE_ROWS_PER_RELEASE_SQL = """
SELECT release, count(*) AS rows,
       count(CASE WHEN loaded_at >= make_timestamptz(CAST(release AS INTEGER) + 1, 2, 1, 0, 0, 0, 'UTC')
                  THEN 1 END) AS late_rows,
       max(loaded_at) AS last_loaded
FROM trials GROUP BY release
"""

STUDY_STATUS_CHANGES_SQL = """
WITH versions AS (
  SELECT id, release, status FROM (
    SELECT id, release, status,
           row_number() OVER (PARTITION BY id, release
                              ORDER BY loaded_at DESC NULLS LAST, status DESC NULLS LAST,
                                       completion DESC NULLS LAST, sponsor DESC NULLS LAST) AS r
    FROM trials WHERE id IS NOT NULL) AS ranked
  WHERE r = 1),
paired AS (
  SELECT release AS from_release, lead(release) OVER (PARTITION BY id ORDER BY release) AS to_release,
         status AS from_status, lead(status) OVER (PARTITION BY id ORDER BY release) AS to_status
  FROM versions)
SELECT from_release, to_release, from_status, to_status, count(*) AS n
FROM paired WHERE to_release IS NOT NULL GROUP BY ALL
"""

CONDITION_FREQUENCIES_SQL = """
SELECT condition, count(*) AS n, count(DISTINCT id) AS studies
FROM (SELECT id, unnest(string_split(conditions, ',')) AS condition
      FROM trials WHERE release = '2021' AND conditions IS NOT NULL) AS t
GROUP BY condition
"""

TOP_CONDITIONS_PER_TYPE_SQL = """
SELECT study_type, CAST(rank AS INTEGER) AS rank, condition, n FROM (
  SELECT study_type, condition, n,
         row_number() OVER (PARTITION BY study_type ORDER BY n DESC, condition ASC) AS rank
  FROM (SELECT type AS study_type, condition, count(*) AS n
        FROM (SELECT type, unnest(string_split(conditions, ',')) AS condition
              FROM trials WHERE release = '2021' AND conditions IS NOT NULL) AS t
        WHERE trim(condition, '{ws}') <> ''
        GROUP BY type, condition) AS c) AS r
WHERE rank <= 5
""".replace("{ws}", PY_WHITESPACE)

COMPLETION_YEAR_TREND_SQL = """
SELECT release, nullif(regexp_extract(completion, '([0-9]{4})$', 1), '') AS year,
       count(CASE WHEN status = 'Completed' THEN 1 END) AS completed,
       count(CASE WHEN status = 'Terminated' THEN 1 END) AS terminated
FROM trials WHERE status IN ('Completed', 'Terminated')
GROUP BY 1, 2
"""
