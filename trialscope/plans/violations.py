"""Company screens over the penalty records.

Parents are strongly skewed, so every per-parent figure is a hash
aggregation with a map-side phase; distinct counts aggregate the
(parent, value) pairs first and count them second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.operators.links import resolve_owners


def parents_by_offense(
    violations: DataFrame, term: str = "bribery", country: str = "USA", state: str = "Illinois"
) -> DataFrame:
    """Distinct (parent, offense) where the offense contains ``term`` and the headquarters match.

    Matching is exact and case-sensitive. Parents sort descending, NULL last.
    """
    rows = violations.where(
        F.col("secondary_offense").contains(term)
        & (F.col("hq_country_of_parent") == country)
        & (F.col("hq_state_of_parent") == state)
    )
    return (
        rows.select(F.col("parent_company").alias("parent"), F.col("secondary_offense").alias("offense"))
        .distinct()
        .orderBy(F.col("parent").desc_nulls_last(), F.col("offense").asc_nulls_last())
    )


def records_per_parent(violations: DataFrame) -> DataFrame:
    """Violation records per parent, most first; the NULL parent appears with 0."""
    return (
        violations.groupBy(F.col("parent_company").alias("parent"))
        .agg(F.count("parent_company").alias("n"))
        .orderBy(F.col("n").desc(), F.col("parent").asc_nulls_last())
    )


def subsidiaries_per_parent(violations: DataFrame) -> DataFrame:
    """Distinct penalised subsidiaries (companies other than the parent itself) and records per parent."""
    rows = violations.where(F.col("parent_company").isNotNull() & F.col("company").isNotNull())
    other = F.when(F.col("company") != F.col("parent_company"), F.col("company"))
    return rows.groupBy(F.col("parent_company").alias("parent")).agg(
        F.count_distinct(other).alias("subsidiaries"),
        F.count(F.lit(1)).alias("records"),
    )


def offense_parents_by_location(violations: DataFrame, term: str = "bribery") -> DataFrame:
    """Per headquarters country and state: distinct parents and records with an offense mentioning ``term``."""
    rows = violations.where(F.col("secondary_offense").contains(term) & F.col("parent_company").isNotNull())
    return rows.groupBy(
        F.col("hq_country_of_parent").alias("country"), F.col("hq_state_of_parent").alias("state")
    ).agg(
        F.count_distinct("parent_company").alias("parents"),
        F.count(F.lit(1)).alias("records"),
    )


def violations_per_penalty_year(violations: DataFrame) -> DataFrame:
    """Records and distinct parents per penalty year, in year order."""
    return (
        violations.groupBy("penalty_year")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("parent_company").alias("parents"))
        .orderBy(F.col("penalty_year").asc_nulls_last())
    )


def ultimate_parent(violations: DataFrame) -> DataFrame:
    """Each parent company's top-level owner, following company-to-parent links.

    A company linked to several parents is owned by the smallest of them.
    Walks that loop end at the smallest name on the loop. ``hops`` counts
    the owner steps until the top-level owner is first reached.
    """
    names = violations.where(F.col("parent_company").isNotNull()).select(
        F.col("parent_company").alias("name")
    ).distinct()
    links = (
        violations.where(
            F.col("company").isNotNull()
            & F.col("parent_company").isNotNull()
            & (F.col("company") != F.col("parent_company"))
        )
        .select(F.col("company").alias("child"), F.col("parent_company").alias("parent"))
        .distinct()
    )
    resolved = resolve_owners(names, links)
    return resolved.select(
        F.col("name").alias("parent"), F.col("root").alias("ultimate"), F.col("hops").cast("int").alias("hops")
    )


# A penalty amount as delivered: a dollar sign, digits grouped by commas, optional cents.
PENALTY_AMOUNT_FORMAT = r"^\$[0-9]{1,3}(?:,[0-9]{3})*(?:\.[0-9]{1,2})?\z"


def penalty_amount(amount: str | Column) -> Column:
    """The amount text as a decimal, NULL when it is not in ``$1,234,567`` form."""
    col = F.col(amount) if isinstance(amount, str) else amount
    digits = F.regexp_replace(col, r"[$,]", "")
    return F.when(col.rlike(PENALTY_AMOUNT_FORMAT), digits.cast("decimal(22,2)"))


def penalty_totals_per_parent(violations: DataFrame) -> DataFrame:
    """Per parent company: records, the total penalty amount, and records whose amount does not parse."""
    rows = violations.where(F.col("parent_company").isNotNull()).select(
        F.col("parent_company").alias("parent"), penalty_amount("penalty_amount").alias("amount")
    )
    return rows.groupBy("parent").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("unparsed_records"),
    )


PARENTS_BY_OFFENSE_SQL = """
SELECT DISTINCT parent_company AS parent, secondary_offense AS offense FROM violations
WHERE contains(secondary_offense, 'bribery') AND hq_country_of_parent = 'USA'
  AND hq_state_of_parent = 'Illinois'
ORDER BY parent DESC NULLS LAST, offense ASC NULLS LAST
"""

RECORDS_PER_PARENT_SQL = """
SELECT parent_company AS parent, count(parent_company) AS n FROM violations
GROUP BY parent_company ORDER BY n DESC, parent ASC NULLS LAST
"""

SUBSIDIARIES_PER_PARENT_SQL = """
SELECT parent_company AS parent,
       count(DISTINCT CASE WHEN company <> parent_company THEN company END) AS subsidiaries,
       count(*) AS records
FROM violations WHERE parent_company IS NOT NULL AND company IS NOT NULL
GROUP BY parent_company
"""

OFFENSE_PARENTS_BY_LOCATION_SQL = """
SELECT hq_country_of_parent AS country, hq_state_of_parent AS state,
       count(DISTINCT parent_company) AS parents, count(*) AS records
FROM violations WHERE contains(secondary_offense, 'bribery') AND parent_company IS NOT NULL
GROUP BY hq_country_of_parent, hq_state_of_parent
"""

PENALTY_TOTALS_PER_PARENT_SQL = r"""
SELECT parent, count(*) AS records,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount,
       count(CASE WHEN amount IS NULL THEN 1 END) AS unparsed_records
FROM (SELECT parent_company AS parent,
             CASE WHEN regexp_full_match(penalty_amount, '\$[0-9]{1,3}(,[0-9]{3})*(\.[0-9]{1,2})?')
                  THEN CAST(replace(replace(penalty_amount, '$', ''), ',', '') AS DECIMAL(22,2)) END AS amount
      FROM violations WHERE parent_company IS NOT NULL) AS v
GROUP BY parent
"""

VIOLATIONS_PER_PENALTY_YEAR_SQL = """
SELECT penalty_year, count(*) AS records, count(DISTINCT parent_company) AS parents
FROM violations GROUP BY penalty_year ORDER BY penalty_year
"""
