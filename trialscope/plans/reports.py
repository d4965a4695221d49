"""End-to-end reports: the data-frame, SQL and line-based analyses as one long table each.

Each report is one lazy plan (a union of its result sets), so all of its
parts run in a single job and share the table scans Spark can reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.text import condition_tokens, field_at, is_nonblank, month_number, month_prefix
from trialscope.operators.counting import frequencies, tally, top_k, top_k_per_group
from trialscope.operators.joins import broadcast_if_small, exclude_listed
from trialscope.plans import current, registry
from trialscope.plans.registry import DEFAULT_RELEASE, DEFAULT_YEAR, parent_names
from trialscope.schema import LISTED_TYPES, MONTHS
from trialscope.session import checkpointed, new_run_folder, stored
from trialscope.sources import landed, staging
from trialscope.sources.archives import corrupt_archives, read_archive_lines
from trialscope.sources.catalog import ensure_database, publish
from trialscope.sources.folders import read_text_folder


def _part(df: DataFrame, analysis: str, label: Column | None, n: Column | str) -> DataFrame:
    label_col = F.lit(None).cast("string") if label is None else label.cast("string")
    n_col = F.col(n) if isinstance(n, str) else n
    return df.select(F.lit(analysis).alias("analysis"), label_col.alias("label"), n_col.alias("n"))


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def registry_report_frames(
    trials: DataFrame, violations: DataFrame, release: str = DEFAULT_RELEASE, year: str = DEFAULT_YEAR
) -> DataFrame:
    """The data-frame analyses of one release as (analysis, label, n) rows."""
    parts = [
        _part(registry.study_count_with_null(trials, release), "studies", None, "n"),
        _part(registry.type_frequencies(trials, release), "types", F.col("study_type"), "n"),
        _part(registry.top_conditions(trials, release), "conditions", F.col("condition"), "n"),
        _part(
            registry.top_unlisted_sponsors_with_null(trials, violations, release),
            "unlisted_sponsors",
            F.col("sponsor"),
            "n",
        ),
        _part(registry.completed_by_label(trials, release, year), "completed_labels", F.col("completion"), "n"),
        _part(
            registry.completed_interventional_by_label(trials, release, year),
            "completed_interventional_labels",
            F.col("completion"),
            "n",
        ),
    ]
    return _union(parts)


# The SQL analyses over the published tables. {db} is the database; :release
# and :year are bound as named parameters.
REGISTRY_REPORT_SPARK_SQL = """
SELECT 'studies' AS analysis, CAST(NULL AS STRING) AS label, CAST(NULL AS STRING) AS detail,
       count(DISTINCT id) AS n
FROM {db}.trials WHERE release = :release
UNION ALL
SELECT 'listed_types', type, CAST(NULL AS STRING), count(type)
FROM {db}.trials WHERE release = :release AND type IN ({listed})
GROUP BY type
UNION ALL
(SELECT 'conditions', condition, CAST(NULL AS STRING), count(*) AS n
 FROM (SELECT explode(split(conditions, ',', -1)) AS condition FROM {db}.trials WHERE release = :release)
 GROUP BY condition ORDER BY n DESC, condition ASC LIMIT 5)
UNION ALL
(SELECT 'unlisted_sponsors', sponsor, CAST(NULL AS STRING), count(*) AS n
 FROM {db}.trials t
 WHERE release = :release AND sponsor IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM {db}.violations v WHERE v.parent_company = t.sponsor)
 GROUP BY sponsor ORDER BY n DESC, sponsor ASC LIMIT 10)
UNION ALL
SELECT 'completed_months', month, CAST(array_position(array({months}), month) AS STRING), count(*)
FROM (SELECT substr(completion, 1, 3) AS month FROM {db}.trials
      WHERE release = :release AND status = 'Completed' AND endswith(completion, :year))
GROUP BY month
UNION ALL
SELECT DISTINCT 'bribery_parents', parent_company, secondary_offense, CAST(NULL AS BIGINT)
FROM {db}.violations
WHERE secondary_offense LIKE '%bribery%' AND hq_country_of_parent = 'USA' AND hq_state_of_parent = 'Illinois'
UNION ALL
SELECT 'records_per_parent', parent_company, CAST(NULL AS STRING), count(parent_company)
FROM {db}.violations GROUP BY parent_company
"""


def registry_report_sql(
    spark: SparkSession,
    trials: DataFrame,
    violations: DataFrame,
    database: str = "registry_db",
    release: str = DEFAULT_RELEASE,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """Publish both tables to ``database``, then run the SQL analyses over the copies.

    Output (analysis, label, detail, n). Month numbers 0 (unrecognised)
    become a NULL detail.
    """
    ensure_database(spark, database)
    publish(trials, database, "trials")
    publish(violations, database, "violations")
    listed = ", ".join(f"'{t}'" for t in LISTED_TYPES)
    months = ", ".join(f"'{m}'" for m in MONTHS)
    sql = REGISTRY_REPORT_SPARK_SQL.replace("{db}", f"`{database}`").replace("{listed}", listed).replace(
        "{months}", months
    )
    report = spark.sql(sql, args={"release": release, "year": year})
    return report.select(
        "analysis", "label", F.when(F.col("detail") != "0", F.col("detail")).alias("detail"), "n"
    )


def archive_report_lines(archives: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Data lines of one year's archives: each member's line 1 and repeats of it removed."""
    chosen = archives.where(F.col("path").contains(f"registry_{year}"))
    lines = checkpointed(read_archive_lines(chosen))
    headers = lines.where(F.col("line_no") == 1).select("archive", "member", F.col("value").alias("header"))
    body = lines.where(F.col("line_no") > 1).join(broadcast_if_small(headers), ["archive", "member"])
    return body.where(F.col("value") != F.col("header")).select("value")


def archive_month_report(
    archives: DataFrame, violations: DataFrame, year: str = DEFAULT_YEAR
) -> DataFrame:
    """The line-based analyses over one year's archives as (analysis, label, n) rows.

    Fields are taken by position from ``|``-separated lines, quotes not
    honoured; missing or empty fields are NULL.
    """
    lines = archive_report_lines(archives, year)

    def field(i: int) -> Column:
        return field_at("value", "|", i, empty_as_null=True)

    fields = lines.select(
        "value",
        field(2).alias("sponsor"),
        field(3).alias("status"),
        field(5).alias("completion"),
        field(6).alias("study_type"),
        field(8).alias("conditions"),
    )
    records = lines.distinct().agg(F.count(F.lit(1)).alias("n"))
    types = frequencies(fields.select("study_type"), ["study_type"])
    tokens = fields.select(F.explode(condition_tokens("conditions")).alias("condition")).where(
        is_nonblank("condition")
    )
    conditions = top_k(frequencies(tokens, ["condition"]), "condition", 5)
    sponsors = exclude_listed(frequencies(fields.select("sponsor"), ["sponsor"]), "sponsor", parent_names(violations))
    unlisted = top_k(sponsors, "sponsor", 10)

    def months(status: str) -> DataFrame:
        rows = fields.where((F.col("status") == status) & F.col("completion").contains(year))
        counts = frequencies(rows.select(month_prefix("completion").alias("month")), ["month"])
        keyed = counts.select(month_number("month").alias("month_no"), "month", "n")
        return keyed.where(F.col("month_no").isNotNull()).orderBy("month_no").limit(9)

    parts = [
        _part(records, "records", None, "n"),
        _part(types, "types", F.col("study_type"), "n"),
        _part(conditions, "conditions", F.col("condition"), "n"),
        _part(unlisted, "unlisted_sponsors", F.col("sponsor"), "n"),
        _part(months("Completed"), "completed_months", F.col("month"), "n"),
        _part(months("Terminated"), "terminated_months", F.col("month"), "n"),
    ]
    return _union(parts)


# ---------------------------------------------------------------- from files to answers

def text_folder_report(
    spark: SparkSession, folder: str, release: str = "2022", year: str = "2022", work: str | None = None
) -> DataFrame:
    """The data-frame analyses over a folder of registry (``.psv``) and penalty (``.csv``) text files.

    The parsed rows go to ``registry`` and ``violations`` below ``work`` (a new folder by
    default), bad lines with their file, line number and reason to ``registry_quarantine`` and
    ``violations_quarantine``.
    """
    work = work or new_run_folder(spark, "text_folder")
    lines = read_text_folder(spark, folder)
    landed.ingest_registry_files(lines, f"{work}/registry", f"{work}/registry_quarantine")
    landed.ingest_violation_files(lines, f"{work}/violations", f"{work}/violations_quarantine")
    return registry_report_frames(
        landed.read_registry_table(spark, f"{work}/registry"),
        landed.read_violation_table(spark, f"{work}/violations"),
        release,
        year,
    )


def _completed_months(year: Column) -> Column:
    """The month of a row that was completed in ``year``, as a list of one, otherwise an empty list."""
    done = (F.col("status") == "Completed") & F.endswith("completion", year)
    return F.when(done, F.array(month_prefix("completion")))


def staged_releases_report(
    spark: SparkSession, archives: DataFrame, violations: DataFrame, work: str | None = None
) -> DataFrame:
    """Studies, types, top conditions, top unlisted sponsors and completed months of every archived release.

    The archives are staged below ``work``, one partition per dataset, and read back once for
    all releases and analyses together. Archives that can't be read and members with unsafe
    names are listed in ``issues`` there.
    """
    work = work or new_run_folder(spark, "staged_releases")
    staging.stage_archives(archives, f"{work}/datasets")
    corrupt_archives(archives).write.mode("overwrite").parquet(f"{work}/issues")
    rows = staging.read_staged(spark, f"{work}/datasets").withColumn("release", staging.dataset_release(F.col("dataset")))
    labels = {
        "studies": F.array("id"),
        "types": F.array("type"),
        "conditions": condition_tokens("conditions"),
        "unlisted_sponsors": F.array("sponsor"),
        "completed_months": _completed_months(F.col("release")),
    }
    counts = stored(tally(rows, labels, ["release"]), "release_counts")

    def of(analysis: str) -> DataFrame:
        return counts.where(F.col("analysis") == analysis)

    sponsors = exclude_listed(of("unlisted_sponsors").where("label IS NOT NULL"), "label", parent_names(violations), broadcast=True)
    studies = of("studies").groupBy("release", "analysis").agg(F.count("label").alias("n"))
    parts = [
        studies.withColumn("label", F.lit(None).cast("string")),
        counts.where(F.col("analysis").isin("types", "completed_months")),
        top_k_per_group(of("conditions"), ["release"], "label", 5),
        top_k_per_group(sponsors, ["release"], "label", 10),
    ]
    return _union([part.select("release", "analysis", "label", "n") for part in parts])


def refresh_current_report(
    spark: SparkSession,
    target: str,
    trials: DataFrame,
    violations: DataFrame,
    lines: DataFrame,
    year: str = "2022",
    k: int = 10,
) -> DataFrame:
    """Bring newly landed files into the lasting tables below ``target``, then report on the current studies.

    ``current`` holds one row per study and ``penalties`` the penalty rows by file, those of
    ``violations`` under the name ``published``; ``registry`` has the parsed registry lines. Bad lines
    are in ``registry_quarantine`` and ``penalties_quarantine``. Running again with the same
    inputs leaves all of them as they are.
    """
    current.merge_releases(spark, f"{target}/current", trials)
    landed.ingest_registry_files(lines, f"{target}/registry", f"{target}/registry_quarantine")
    parsed = landed.read_registry_table(spark, f"{target}/registry")
    current.upsert_current(spark, f"{target}/current", current.landed_candidates(parsed))
    landed.ingest_violation_files(lines, f"{target}/penalties", f"{target}/penalties_quarantine")
    landed.publish_violation_rows(violations, f"{target}/penalties", "published")

    studies = current.read_current(spark, f"{target}/current")
    penalties = landed.read_violation_table(spark, f"{target}/penalties")
    labels = {
        "statuses": F.array("status"),
        "types": F.array("type"),
        "unlisted_sponsors": F.array("sponsor"),
        "completed_months": _completed_months(F.lit(year)),
    }
    counts = stored(tally(studies, labels), "current_counts")
    is_sponsor = F.col("analysis") == "unlisted_sponsors"
    sponsors = exclude_listed(counts.where(is_sponsor & F.col("label").isNotNull()), "label", parent_names(penalties))
    total = studies.agg(F.count(F.lit(1)).alias("n"))
    return _union([_part(total, "studies", None, "n"), counts.where(~is_sponsor), top_k(sponsors, "label", k)])


def counting_differences(
    trials: DataFrame, violations: DataFrame, release: str = DEFAULT_RELEASE, year: str = DEFAULT_YEAR
) -> DataFrame:
    """Where the three usual ways of counting a release disagree: one row per question and label.

    ``frames_n`` keeps missing values, ``sql_n`` leaves them out, and ``lines_n`` counts whole
    records, non-blank conditions and the first months only. A count is NULL where its way
    doesn't return the label. All answers are laid below each other and
    grouped once, so nothing is joined.
    """
    months = registry.completed_by_label(trials, release, year).groupBy(month_prefix("completion").alias("month")).agg(F.sum("n").alias("n"))
    missing_last = registry.top_unlisted_sponsors_with_null(trials, violations, release)
    types = registry.type_frequencies(trials, release)
    answers = {
        ("studies", None): (
            registry.study_count_with_null(trials, release),
            registry.study_count(trials, release),
            registry.study_count_records(trials, release),
        ),
        ("types", "study_type"): (types, registry.type_frequencies_listed(trials, release), types),
        ("conditions", "condition"): (
            registry.top_conditions(trials, release),
            registry.top_conditions(trials, release),
            registry.top_conditions_nonblank(trials, release),
        ),
        ("unlisted_sponsors", "sponsor"): (
            missing_last,
            registry.top_unlisted_sponsors(trials, violations, release),
            missing_last,
        ),
        ("completed_months", "month"): (
            months,
            registry.completed_by_month(trials, release, year),
            registry.completed_first_months(trials, release, year),
        ),
    }
    ways = ("frames_n", "sql_n", "lines_n")
    parts = [
        _part(counts, question, F.col(label) if label else None, "n").withColumn("way", F.lit(way))
        for (question, label), found in answers.items()
        for way, counts in zip(ways, found, strict=True)
    ]
    own = [F.max(F.when(F.col("way") == way, F.col("n"))).alias(way) for way in ways]
    table = _union(parts).groupBy(F.col("analysis").alias("question"), "label").agg(*own)
    return table.where("NOT (frames_n <=> sql_n AND sql_n <=> lines_n)")


REGISTRY_REPORT_FRAMES_SQL = """
SELECT 'studies' AS analysis, CAST(NULL AS VARCHAR) AS label, count(*) AS n
FROM (SELECT DISTINCT id FROM trials WHERE release = '2021') AS d
UNION ALL
SELECT 'types', type, count(*) FROM trials WHERE release = '2021' GROUP BY type
UNION ALL
(SELECT 'conditions', condition, count(*) AS n
 FROM (SELECT unnest(string_split(conditions, ',')) AS condition
       FROM trials WHERE release = '2021' AND conditions IS NOT NULL) AS t
 GROUP BY condition ORDER BY n DESC, condition ASC LIMIT 5)
UNION ALL
(SELECT 'unlisted_sponsors', sponsor, count(*) AS n FROM trials t
 WHERE release = '2021' AND NOT EXISTS (SELECT 1 FROM violations v WHERE v.parent_company = t.sponsor)
 GROUP BY sponsor ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT 10)
UNION ALL
SELECT 'completed_labels', completion, count(*) FROM trials
WHERE release = '2021' AND contains(status, 'Completed') AND contains(completion, '2021')
GROUP BY completion
UNION ALL
SELECT 'completed_interventional_labels', completion, count(*) FROM trials
WHERE release = '2021' AND contains(status, 'Completed') AND contains(completion, '2021')
  AND contains(type, 'Interventional')
GROUP BY completion
"""

REGISTRY_REPORT_SQL_SQL = """
SELECT 'studies' AS analysis, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS VARCHAR) AS detail,
       count(DISTINCT id) AS n
FROM trials WHERE release = '2021'
UNION ALL
SELECT 'listed_types', type, NULL, count(*) FROM trials
WHERE release = '2021'
  AND type IN ('Interventional', 'Observational', 'Observational [Patient Registry]', 'Expanded Access')
GROUP BY type
UNION ALL
(SELECT 'conditions', condition, NULL, count(*) AS n
 FROM (SELECT unnest(string_split(conditions, ',')) AS condition
       FROM trials WHERE release = '2021' AND conditions IS NOT NULL) AS t
 GROUP BY condition ORDER BY n DESC, condition ASC LIMIT 5)
UNION ALL
(SELECT 'unlisted_sponsors', sponsor, NULL, count(*) AS n FROM trials t
 WHERE release = '2021' AND sponsor IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM violations v WHERE v.parent_company = t.sponsor)
 GROUP BY sponsor ORDER BY n DESC, sponsor ASC LIMIT 10)
UNION ALL
SELECT 'completed_months', substr(completion, 1, 3),
       CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                          substr(completion, 1, 3)) AS VARCHAR),
       count(*)
FROM trials WHERE release = '2021' AND status = 'Completed' AND ends_with(completion, '2021')
GROUP BY 2, 3
UNION ALL
SELECT DISTINCT 'bribery_parents', parent_company, secondary_offense, CAST(NULL AS BIGINT) FROM violations
WHERE contains(secondary_offense, 'bribery') AND hq_country_of_parent = 'USA' AND hq_state_of_parent = 'Illinois'
UNION ALL
SELECT 'records_per_parent', parent_company, NULL, count(parent_company) FROM violations GROUP BY parent_company
"""


def _counting_differences_sql() -> str:
    months = f"SELECT substr(completion, 1, 3) AS month, sum(n) AS n FROM ({registry.COMPLETED_BY_LABEL_SQL}) AS l GROUP BY 1"
    ways = {
        ("studies", "NULL"): (registry.STUDY_COUNT_WITH_NULL_SQL, registry.STUDY_COUNT_SQL, registry.STUDY_COUNT_RECORDS_SQL),
        ("types", "study_type"): (registry.TYPE_FREQUENCIES_SQL, registry.TYPE_FREQUENCIES_LISTED_SQL, registry.TYPE_FREQUENCIES_SQL),
        ("conditions", "condition"): (registry.TOP_CONDITIONS_SQL, registry.TOP_CONDITIONS_SQL, registry.TOP_CONDITIONS_NONBLANK_SQL),
        ("unlisted_sponsors", "sponsor"): (
            registry.TOP_UNLISTED_SPONSORS_WITH_NULL_SQL,
            registry.TOP_UNLISTED_SPONSORS_SQL,
            registry.TOP_UNLISTED_SPONSORS_WITH_NULL_SQL,
        ),
        ("completed_months", "month"): (months, registry.COMPLETED_BY_MONTH_SQL, registry.COMPLETED_FIRST_MONTHS_SQL),
    }
    answers = " UNION ALL ".join(
        f"SELECT '{question}' AS question, CAST({label} AS VARCHAR) AS label, {at} AS way, n FROM ({sql}) AS a"
        for (question, label), found in ways.items()
        for at, sql in enumerate(found)
    )
    return f"""
SELECT * FROM (
  SELECT question, label, CAST(sum(n) FILTER (way = 0) AS BIGINT) AS frames_n, CAST(sum(n) FILTER (way = 1) AS BIGINT) AS sql_n,
         CAST(sum(n) FILTER (way = 2) AS BIGINT) AS lines_n
  FROM ({answers}) AS u GROUP BY question, label) AS g
WHERE frames_n IS DISTINCT FROM sql_n OR sql_n IS DISTINCT FROM lines_n
"""


COUNTING_DIFFERENCES_SQL = _counting_differences_sql()
