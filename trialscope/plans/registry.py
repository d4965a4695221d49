"""Analyses of one registry release: study counts, types, conditions, sponsors, months.

Each function takes the full ``trials`` table and selects one release with a
filter on ``release``, which reaches the Parquet scan as a pushed filter.
Nothing is trimmed or case-folded: text compares exactly as delivered.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables
registered as views under their names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.text import (
    condition_tokens,
    is_nonblank,
    month_number,
    month_prefix,
)
from trialscope.operators.counting import count_order, frequencies, top_k
from trialscope.operators.joins import distinct_keys, exclude_listed
from trialscope.schema import LISTED_TYPES, MONTHS, REGISTRY_FIELDS

DEFAULT_RELEASE = "2021"
DEFAULT_YEAR = "2021"


def release_rows(trials: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """The rows of one yearly extract."""
    return trials.where(F.col("release") == release)


# ---------------------------------------------------------------- study counts

def study_count(trials: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Distinct non-NULL study ids in a release (one row, ``n``)."""
    return release_rows(trials, release).agg(F.count_distinct("id").alias("n"))


def study_count_with_null(trials: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Distinct study ids in a release, a missing id counted as one more value."""
    return release_rows(trials, release).select("id").distinct().agg(F.count(F.lit(1)).alias("n"))


def study_count_records(trials: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Distinct whole registry records (the nine fields, NULLs equal) in a release."""
    return (
        release_rows(trials, release)
        .select(*REGISTRY_FIELDS)
        .distinct()
        .agg(F.count(F.lit(1)).alias("n"))
    )


STUDY_COUNT_SQL = """
SELECT count(DISTINCT id) AS n FROM trials WHERE release = '2021'
"""

STUDY_COUNT_WITH_NULL_SQL = """
SELECT count(*) AS n FROM (SELECT DISTINCT id FROM trials WHERE release = '2021') AS d
"""

STUDY_COUNT_RECORDS_SQL = """
SELECT count(*) AS n FROM (
  SELECT DISTINCT id, sponsor, status, start, completion, type, submission, conditions, interventions
  FROM trials WHERE release = '2021') AS d
"""


# ---------------------------------------------------------------- study types

def type_frequencies(trials: DataFrame, release: str = DEFAULT_RELEASE, types: list[str] | None = None) -> DataFrame:
    """Rows per study type, most frequent first; ``types`` restricts to listed values.

    With no ``types`` every value counts, the missing type as its own group.
    """
    rows = release_rows(trials, release)
    if types is not None:
        rows = rows.where(F.col("type").isin(types))
    counts = frequencies(rows.select(F.col("type").alias("study_type")), ["study_type"])
    return counts.orderBy(*count_order("n", "study_type"))


def type_frequencies_listed(trials: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Rows per study type for the four listed types only."""
    return type_frequencies(trials, release, LISTED_TYPES)


TYPE_FREQUENCIES_SQL = """
SELECT type AS study_type, count(*) AS n FROM trials WHERE release = '2021'
GROUP BY type ORDER BY n DESC, study_type ASC NULLS LAST
"""

TYPE_FREQUENCIES_LISTED_SQL = """
SELECT type AS study_type, count(*) AS n FROM trials
WHERE release = '2021'
  AND type IN ('Interventional', 'Observational', 'Observational [Patient Registry]', 'Expanded Access')
GROUP BY type ORDER BY n DESC, study_type ASC
"""


# ---------------------------------------------------------------- conditions

def condition_occurrences(rows: DataFrame, drop_blank: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per condition token occurrence (column ``condition``).

    Tokens are untrimmed; empty tokens count unless ``drop_blank`` drops empty
    and white-space-only ones. ``keep`` carries other columns along.
    """
    tokens = rows.select(*keep, F.explode(condition_tokens("conditions")).alias("condition"))
    if drop_blank:
        tokens = tokens.where(is_nonblank("condition"))
    return tokens


def top_conditions(trials: DataFrame, release: str = DEFAULT_RELEASE, k: int = 5, drop_blank: bool = False) -> DataFrame:
    """The k most frequent condition tokens of a release."""
    tokens = condition_occurrences(release_rows(trials, release).select("conditions"), drop_blank)
    return top_k(frequencies(tokens, ["condition"]), "condition", k)


def top_conditions_nonblank(trials: DataFrame, release: str = DEFAULT_RELEASE, k: int = 5) -> DataFrame:
    """The k most frequent condition tokens, ignoring empty and white-space-only ones."""
    return top_conditions(trials, release, k, drop_blank=True)


TOP_CONDITIONS_SQL = """
SELECT condition, count(*) AS n
FROM (SELECT unnest(string_split(conditions, ',')) AS condition
      FROM trials WHERE release = '2021' AND conditions IS NOT NULL) AS t
GROUP BY condition ORDER BY n DESC, condition ASC LIMIT 5
"""

# Python's white-space characters (str.isspace), used to recognise blank tokens.
PY_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

TOP_CONDITIONS_NONBLANK_SQL = """
SELECT condition, count(*) AS n
FROM (SELECT unnest(string_split(conditions, ',')) AS condition
      FROM trials WHERE release = '2021' AND conditions IS NOT NULL) AS t
WHERE trim(condition, '{ws}') <> ''
GROUP BY condition ORDER BY n DESC, condition ASC LIMIT 5
""".replace("{ws}", PY_WHITESPACE)


# ---------------------------------------------------------------- sponsors

def parent_names(violations: DataFrame) -> DataFrame:
    """Distinct non-NULL parent company names, column ``key``."""
    return distinct_keys(violations, "parent_company")


def sponsor_counts(trials: DataFrame, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Rows per sponsor of a release (NULL sponsor as one group)."""
    return frequencies(release_rows(trials, release).select("sponsor"), ["sponsor"])


def top_unlisted_sponsors(
    trials: DataFrame,
    violations: DataFrame,
    release: str = DEFAULT_RELEASE,
    k: int = 10,
    keep_null: bool = False,
) -> DataFrame:
    """The k sponsors with most rows among those equal to no penalty parent.

    Sponsors are counted first, so the anti join sees one row per sponsor; a
    sponsor holding a large share of rows costs nothing extra. With
    ``keep_null`` the missing sponsor is ranked as one group.
    """
    counts = sponsor_counts(trials, release)
    if not keep_null:
        counts = counts.where(F.col("sponsor").isNotNull())
    unlisted = exclude_listed(counts, "sponsor", parent_names(violations))
    return top_k(unlisted, "sponsor", k)


def top_unlisted_sponsors_with_null(
    trials: DataFrame, violations: DataFrame, release: str = DEFAULT_RELEASE, k: int = 10
) -> DataFrame:
    """As :func:`top_unlisted_sponsors`, the missing sponsor ranked as one group."""
    return top_unlisted_sponsors(trials, violations, release, k, keep_null=True)


TOP_UNLISTED_SPONSORS_SQL = """
SELECT sponsor, count(*) AS n FROM trials
WHERE release = '2021' AND sponsor IS NOT NULL
  AND sponsor NOT IN (SELECT parent_company FROM violations WHERE parent_company IS NOT NULL)
GROUP BY sponsor ORDER BY n DESC, sponsor ASC LIMIT 10
"""

TOP_UNLISTED_SPONSORS_WITH_NULL_SQL = """
SELECT sponsor, count(*) AS n FROM trials t
WHERE release = '2021'
  AND NOT EXISTS (SELECT 1 FROM violations v WHERE v.parent_company = t.sponsor)
GROUP BY sponsor ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT 10
"""


# ---------------------------------------------------------------- months

def monthly_counts(
    trials: DataFrame,
    status: str = "Completed",
    release: str = DEFAULT_RELEASE,
    year: str = DEFAULT_YEAR,
    first: int | None = None,
) -> DataFrame:
    """Rows per completion month for one exact status and a completion ending in the year.

    ``month`` is the label's first three characters and ``month_no`` its
    calendar number (NULL when not a month). Rows come in calendar order,
    unrecognised months first. With ``first`` only the first ``first``
    recognised months that have rows are kept.
    """
    rows = release_rows(trials, release).where(
        (F.col("status") == status) & F.col("completion").endswith(year)
    )
    counts = frequencies(rows.select(month_prefix("completion").alias("month")), ["month"])
    counts = counts.select(month_number("month").alias("month_no"), "month", "n")
    if first is not None:
        return counts.where(F.col("month_no").isNotNull()).orderBy("month_no").limit(first)
    return counts.orderBy(F.col("month_no").asc_nulls_first(), F.col("month"))


def completed_by_month(trials: DataFrame, release: str = DEFAULT_RELEASE, year: str = DEFAULT_YEAR) -> DataFrame:
    """Completed studies per calendar month of a completion year."""
    return monthly_counts(trials, "Completed", release, year)


def completed_first_months(trials: DataFrame, release: str = DEFAULT_RELEASE, year: str = DEFAULT_YEAR) -> DataFrame:
    """Completed studies in the first nine recognised months that have any."""
    return monthly_counts(trials, "Completed", release, year, first=9)


def terminated_first_months(trials: DataFrame, release: str = DEFAULT_RELEASE, year: str = DEFAULT_YEAR) -> DataFrame:
    """Terminated studies in the first nine recognised months that have any."""
    return monthly_counts(trials, "Terminated", release, year, first=9)


def completion_label_counts(
    trials: DataFrame,
    status: str = "Completed",
    release: str = DEFAULT_RELEASE,
    year: str = DEFAULT_YEAR,
    study_type: str | None = None,
) -> DataFrame:
    """Rows per raw completion label, matching status, year and type by substring.

    Labels sort alphabetically, so April precedes January.
    """
    cond = F.col("status").contains(status) & F.col("completion").contains(year)
    if study_type is not None:
        cond = cond & F.col("type").contains(study_type)
    rows = release_rows(trials, release).where(cond)
    return frequencies(rows.select("completion"), ["completion"]).orderBy("completion")


def completed_by_label(trials: DataFrame, release: str = DEFAULT_RELEASE, year: str = DEFAULT_YEAR) -> DataFrame:
    """Completed studies per raw completion label containing the year."""
    return completion_label_counts(trials, "Completed", release, year)


def completed_interventional_by_label(
    trials: DataFrame, release: str = DEFAULT_RELEASE, year: str = DEFAULT_YEAR
) -> DataFrame:
    """Completed interventional studies per raw completion label containing the year."""
    return completion_label_counts(trials, "Completed", release, year, study_type="Interventional")


def monthly_report_text(trials: DataFrame, release: str = DEFAULT_RELEASE, year: str = DEFAULT_YEAR) -> DataFrame:
    """Completed and terminated first-nine-month counts rendered as report lines."""
    parts = []
    for status in ("Completed", "Terminated"):
        counts = monthly_counts(trials, status, release, year, first=9)
        parts.append(
            counts.select(
                F.lit(status).alias("status"),
                "month_no",
                F.format_string(f"{status} trials in %s {year}: %d", "month", "n").alias("line"),
            )
        )
    return parts[0].unionByName(parts[1])


_MONTH_LIST_SQL = "[" + ", ".join(f"'{m}'" for m in MONTHS) + "]"
_MONTH_NO_SQL = f"CAST(list_position({_MONTH_LIST_SQL}, substr(completion, 1, 3)) AS INTEGER)"

COMPLETED_BY_MONTH_SQL = f"""
SELECT {_MONTH_NO_SQL} AS month_no, substr(completion, 1, 3) AS month, count(*) AS n
FROM trials WHERE release = '2021' AND status = 'Completed' AND ends_with(completion, '2021')
GROUP BY 1, 2 ORDER BY month_no ASC NULLS FIRST, month
"""

_FIRST_MONTHS_SQL = f"""
SELECT month_no, month, n FROM (
  SELECT {_MONTH_NO_SQL} AS month_no, substr(completion, 1, 3) AS month, count(*) AS n
  FROM trials WHERE release = '2021' AND status = '{{status}}' AND ends_with(completion, '2021')
  GROUP BY 1, 2) AS m
WHERE month_no IS NOT NULL ORDER BY month_no LIMIT 9
"""
COMPLETED_FIRST_MONTHS_SQL = _FIRST_MONTHS_SQL.replace("{status}", "Completed")
TERMINATED_FIRST_MONTHS_SQL = _FIRST_MONTHS_SQL.replace("{status}", "Terminated")

COMPLETED_BY_LABEL_SQL = """
SELECT completion, count(*) AS n FROM trials
WHERE release = '2021' AND contains(status, 'Completed') AND contains(completion, '2021')
GROUP BY completion ORDER BY completion
"""

COMPLETED_INTERVENTIONAL_BY_LABEL_SQL = """
SELECT completion, count(*) AS n FROM trials
WHERE release = '2021' AND contains(status, 'Completed') AND contains(completion, '2021')
  AND contains(type, 'Interventional')
GROUP BY completion ORDER BY completion
"""

MONTHLY_REPORT_TEXT_SQL = f"""
SELECT status, month_no, status || ' trials in ' || month || ' 2021: ' || CAST(n AS VARCHAR) AS line
FROM (
  SELECT status, month_no, month, n,
         row_number() OVER (PARTITION BY status ORDER BY month_no) AS r
  FROM (SELECT status, {_MONTH_NO_SQL} AS month_no, substr(completion, 1, 3) AS month, count(*) AS n
        FROM trials WHERE release = '2021' AND status IN ('Completed', 'Terminated')
          AND ends_with(completion, '2021')
        GROUP BY 1, 2, 3) AS c
  WHERE month_no IS NOT NULL) AS ranked
WHERE r <= 9
"""
