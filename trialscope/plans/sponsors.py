"""Sponsors against penalty parents: rankings, reconciliation and spelling variants.

Every function aggregates trial rows per raw sponsor before joining, so the
join inputs are one row per name rather than one per trial row; one sponsor
holding a tenth of the rows is absorbed by the map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.text import name_normal_form
from trialscope.operators.counting import frequencies, top_k, top_k_per_group
from trialscope.operators.joins import distinct_keys, exclude_listed
from trialscope.operators.similar import one_edit_apart
from trialscope.plans.registry import DEFAULT_RELEASE, parent_names, release_rows
from trialscope.session import stored


def sponsor_study_counts(trials: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Rows and distinct non-NULL study ids per sponsor of a release, NULL sponsor included."""
    return release_rows(trials, release).groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("studies")
    )


def top_unlisted_sponsors_per_release(trials: DataFrame, violations: DataFrame, k: int = 10) -> DataFrame:
    """The k leading unlisted sponsors of every release, ranked 1..k."""
    counts = frequencies(trials.where(F.col("sponsor").isNotNull()), ["release", "sponsor"])
    unlisted = exclude_listed(counts, "sponsor", parent_names(violations))
    ranked = top_k_per_group(unlisted, ["release"], "sponsor", k)
    return ranked.select("release", "rank", "sponsor", "n")


def top_unlisted_sponsors_normalized(
    trials: DataFrame, violations: DataFrame, release: str = DEFAULT_RELEASE, k: int = 10
) -> DataFrame:
    """Unlisted sponsor ranking with names matched by normal form (case, quotes, spacing ignored)."""
    counts = frequencies(release_rows(trials, release).where(F.col("sponsor").isNotNull()), ["sponsor"])
    normal_counts = counts.select(name_normal_form("sponsor").alias("normal"), "n")
    parents = distinct_keys(parent_names(violations), name_normal_form("key"))
    # An outer join and a NULL test, not an anti join: the optimizer would push an
    # anti join below the count and normalise every trial row instead of every name.
    matched = normal_counts.join(parents, normal_counts["normal"] == parents["key"], "left_outer")
    unlisted = matched.where(F.col("key").isNull()).select("normal", "n")
    grouped = unlisted.groupBy(F.col("normal").alias("sponsor")).agg(F.sum("n").alias("n"))
    return top_k(grouped, "sponsor", k)


def sponsor_spelling_variants(trials: DataFrame) -> DataFrame:
    """Normal forms that more than one raw sponsor spelling maps to.

    ``top_spelling`` is the spelling with most rows, ties to the smaller one.
    """
    counts = frequencies(trials.where(F.col("sponsor").isNotNull()), ["sponsor"], "rows")
    with_normal = counts.withColumn("normal", name_normal_form("sponsor"))
    best = F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("sponsor").alias("spelling")))
    grouped = with_normal.groupBy("normal").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("rows").alias("rows"),
        best.alias("best"),
    )
    return grouped.where(F.col("spellings") >= 2).select(
        "normal", "spellings", "rows", F.col("best.spelling").alias("top_spelling")
    )


def sponsor_parent_reconciliation(trials: DataFrame, violations: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Every sponsor name and every parent name with row counts on each side (0 when absent)."""
    sponsors = frequencies(
        release_rows(trials, release).where(F.col("sponsor").isNotNull()).select(F.col("sponsor").alias("name")),
        ["name"],
        "trial_rows",
    )
    parents = frequencies(
        violations.where(F.col("parent_company").isNotNull()).select(F.col("parent_company").alias("name")),
        ["name"],
        "violation_rows",
    )
    joined = sponsors.join(parents, "name", "full_outer")
    return joined.select(
        "name",
        F.coalesce("trial_rows", F.lit(0)).alias("trial_rows"),
        F.coalesce("violation_rows", F.lit(0)).alias("violation_rows"),
    )


def listed_sponsor_violations(
    trials: DataFrame, violations: DataFrame, release: str = DEFAULT_RELEASE, term: str = "bribery"
) -> DataFrame:
    """Sponsors that are penalty parents, with trial rows, violation rows and ``term`` offenses."""
    sponsors = frequencies(
        release_rows(trials, release).where(F.col("sponsor").isNotNull()), ["sponsor"], "trial_rows"
    )
    parents = (
        violations.where(F.col("parent_company").isNotNull())
        .groupBy(F.col("parent_company").alias("sponsor"))
        .agg(
            F.count(F.lit(1)).alias("violation_rows"),
            F.count(F.when(F.col("secondary_offense").contains(term), 1)).alias("bribery_rows"),
        )
    )
    return sponsors.join(parents, "sponsor", "inner").select(
        "sponsor", "trial_rows", "violation_rows", "bribery_rows"
    )


def similar_sponsor_names(trials: DataFrame) -> DataFrame:
    """Pairs of sponsor names, in normal form, that one typing error turns into each other, with their rows."""
    spelled = frequencies(trials.where(F.col("sponsor").isNotNull()), ["sponsor"], "rows")
    names = spelled.groupBy(name_normal_form("sponsor").alias("name")).agg(F.sum("rows").alias("rows"))
    names = stored(names, "sponsor_names")
    a, b = (names.select(F.col("name").alias(f"name_{side}"), F.col("rows").alias(f"rows_{side}")) for side in "ab")
    return one_edit_apart(names).join(a, "name_a").join(b, "name_b").select("name_a", "name_b", "rows_a", "rows_b")


def sponsor_parent_matches_normalized(
    trials: DataFrame, violations: DataFrame, release: str = DEFAULT_RELEASE
) -> DataFrame:
    """Names that sponsors of a release and penalised parents share in normal form, with every raw spelling of each side."""

    def spellings(rows: DataFrame, column: str, side: str) -> DataFrame:
        counts = frequencies(rows.where(F.col(column).isNotNull()), [column], "n")
        return counts.groupBy(name_normal_form(column).alias("normal")).agg(
            F.sort_array(F.collect_list(column)).alias(f"{side}_spellings"), F.sum("n").alias(f"{side}_rows")
        )

    sponsors = spellings(release_rows(trials, release), "sponsor", "sponsor")
    return sponsors.join(spellings(violations, "parent_company", "parent"), "normal").select(
        "normal", "sponsor_spellings", "parent_spellings",
        F.col("sponsor_rows").alias("trial_rows"), F.col("parent_rows").alias("violation_rows"),
    )


def penalised_sponsor_outcomes(trials: DataFrame, violations: DataFrame) -> DataFrame:
    """How studies ended in every release, for sponsors that are penalised parents and for all others."""
    by_sponsor = trials.where(F.col("sponsor").isNotNull()).groupBy("release", "sponsor").agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.count_if(F.col("status") == status).alias(status.lower()) for status in ("Completed", "Terminated", "Withdrawn")),
    )
    parents = parent_names(violations)
    marked = by_sponsor.join(parents, by_sponsor["sponsor"] == parents["key"], "left")
    totals = marked.groupBy("release", F.col("key").isNotNull().alias("penalised")).agg(
        *(F.sum(name).alias(name) for name in ("rows", "completed", "terminated", "withdrawn"))
    )
    return totals.withColumn("terminated_share", F.try_divide("terminated", F.col("completed") + F.col("terminated")))


SPONSOR_STUDY_COUNTS_SQL = """
SELECT sponsor, count(*) AS rows, count(DISTINCT id) AS studies
FROM trials WHERE release = '2021' GROUP BY sponsor
"""

TOP_UNLISTED_SPONSORS_PER_RELEASE_SQL = """
SELECT release, CAST(rank AS INTEGER) AS rank, sponsor, n FROM (
  SELECT release, sponsor, n, row_number() OVER (PARTITION BY release ORDER BY n DESC, sponsor) AS rank
  FROM (SELECT release, sponsor, count(*) AS n FROM trials
        WHERE sponsor IS NOT NULL
          AND sponsor NOT IN (SELECT parent_company FROM violations WHERE parent_company IS NOT NULL)
        GROUP BY release, sponsor) AS c) AS r
WHERE rank <= 10
"""

SPONSOR_PARENT_RECONCILIATION_SQL = """
SELECT coalesce(s.name, p.name) AS name, coalesce(s.trial_rows, 0) AS trial_rows,
       coalesce(p.violation_rows, 0) AS violation_rows
FROM (SELECT sponsor AS name, count(*) AS trial_rows FROM trials
      WHERE release = '2021' AND sponsor IS NOT NULL GROUP BY sponsor) AS s
FULL OUTER JOIN (SELECT parent_company AS name, count(*) AS violation_rows FROM violations
      WHERE parent_company IS NOT NULL GROUP BY parent_company) AS p
ON s.name = p.name
"""

LISTED_SPONSOR_VIOLATIONS_SQL = """
SELECT s.sponsor, s.trial_rows, p.violation_rows, p.bribery_rows
FROM (SELECT sponsor, count(*) AS trial_rows FROM trials
      WHERE release = '2021' AND sponsor IS NOT NULL GROUP BY sponsor) AS s
JOIN (SELECT parent_company AS sponsor, count(*) AS violation_rows,
             count(CASE WHEN contains(secondary_offense, 'bribery') THEN 1 END) AS bribery_rows
      FROM violations WHERE parent_company IS NOT NULL GROUP BY parent_company) AS p
ON s.sponsor = p.sponsor
"""

# Unicode White_Space as an RE2 character class, for the normal form in DuckDB.
_WS_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _normal_sql(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')"
    unquoted = f"regexp_replace({trimmed}, '^\"+|\"+$', '', 'g')"
    retrimmed = f"regexp_replace({unquoted}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')"
    return f"lower(regexp_replace({retrimmed}, '{_WS_CLASS}+', ' ', 'g'))"


SPONSOR_SPELLING_VARIANTS_SQL = f"""
WITH spelled AS (
  SELECT sponsor, count(*) AS rows, {_normal_sql('sponsor')} AS normal
  FROM trials WHERE sponsor IS NOT NULL GROUP BY sponsor)
SELECT normal, count(*) AS spellings, CAST(sum(rows) AS BIGINT) AS rows,
       first(sponsor ORDER BY rows DESC, sponsor ASC) AS top_spelling
FROM spelled GROUP BY normal HAVING count(*) >= 2
"""

TOP_UNLISTED_SPONSORS_NORMALIZED_SQL = f"""
SELECT {_normal_sql('sponsor')} AS sponsor, count(*) AS n FROM trials
WHERE release = '2021' AND sponsor IS NOT NULL
  AND {_normal_sql('sponsor')} NOT IN (
    SELECT {_normal_sql('parent_company')} FROM violations WHERE parent_company IS NOT NULL)
GROUP BY 1 ORDER BY n DESC, sponsor ASC LIMIT 10
"""

SPONSOR_PARENT_MATCHES_NORMALIZED_SQL = f"""
SELECT normal, sponsor_spellings, parent_spellings, trial_rows, violation_rows
FROM (SELECT {_normal_sql('sponsor')} AS normal, list_sort(list(DISTINCT sponsor)) AS sponsor_spellings, count(*) AS trial_rows
      FROM trials WHERE release = '2021' AND sponsor IS NOT NULL GROUP BY 1) AS s
JOIN (SELECT {_normal_sql('parent_company')} AS normal, list_sort(list(DISTINCT parent_company)) AS parent_spellings,
             count(*) AS violation_rows
      FROM violations WHERE parent_company IS NOT NULL GROUP BY 1) AS p USING (normal)
"""

PENALISED_SPONSOR_OUTCOMES_SQL = """
SELECT release, penalised, count(*) AS rows, count(*) FILTER (status = 'Completed') AS completed,
       count(*) FILTER (status = 'Terminated') AS terminated, count(*) FILTER (status = 'Withdrawn') AS withdrawn,
       count(*) FILTER (status = 'Terminated') / nullif(count(*) FILTER (status IN ('Completed', 'Terminated')), 0) AS terminated_share
FROM (SELECT *, sponsor IN (SELECT parent_company FROM violations WHERE parent_company IS NOT NULL) AS penalised
      FROM trials WHERE sponsor IS NOT NULL) AS t
GROUP BY release, penalised
"""

SIMILAR_SPONSOR_NAMES_SQL = f"""
WITH names AS (SELECT {_normal_sql('sponsor')} AS name, count(*) AS rows FROM trials WHERE sponsor IS NOT NULL GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, a.rows AS rows_a, b.rows AS rows_b
FROM names a JOIN names b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE levenshtein(a.name, b.name) = 1
"""
