"""One nested record per listed parent company: subsidiaries, penalties by year, current studies by status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.operators.counting import frequencies
from trialscope.operators.joins import distinct_keys, keep_listed
from trialscope.plans.current import MERGE_RELEASES_CURRENT_SQL

# A dollar sign, a digit, then digits and commas only.
WHOLE_DOLLARS = r"\A\$[0-9][0-9,]*\z"

_EMPTY_LISTS = {
    "subsidiaries": "array<string>",
    "penalties": "array<struct<penalty_year: string, records: bigint, amount: decimal(38,0)>>",
    "studies": "array<struct<status: string, studies: bigint>>",
}


def parent_company_profiles(parent_companies: DataFrame, violations: DataFrame, current: DataFrame) -> DataFrame:
    """Each listed parent with its penalised subsidiaries, penalties by year and current studies by status.

    Penalties and studies are counted apart, down to one row per company, before they are joined, so
    neither multiplies the other. Names match exactly. An amount that isn't whole dollars adds 0. Lists are
    sorted, NULL first, and empty where there is nothing.
    """
    names = distinct_keys(parent_companies, "parent_company")
    penalties = keep_listed(violations, "parent_company", names)
    other = F.when(F.col("company") != F.col("parent_company"), F.col("company"))
    subsidiaries = penalties.groupBy("parent_company").agg(F.sort_array(F.collect_set(other)).alias("subsidiaries"))

    digits = F.regexp_replace("penalty_amount", "[$,]", "").try_cast("decimal(38,0)")
    amount = F.coalesce(F.when(F.col("penalty_amount").rlike(WHOLE_DOLLARS), digits), F.lit(0).cast("decimal(38,0)"))
    years = penalties.groupBy("parent_company", "penalty_year").agg(
        F.count(F.lit(1)).alias("records"), F.sum(amount).alias("amount")
    )
    by_year = years.groupBy("parent_company").agg(
        F.sort_array(F.collect_list(F.struct("penalty_year", "records", "amount"))).alias("penalties")
    )
    statuses = frequencies(keep_listed(current, "sponsor", names), ["sponsor", "status"], "studies")
    by_status = statuses.groupBy(F.col("sponsor").alias("parent_company")).agg(
        F.sort_array(F.collect_list(F.struct("status", "studies"))).alias("studies")
    )
    found = parent_companies.select("parent_company", "hq_country_of_parent", "hq_state_of_parent")
    for part in (subsidiaries, by_year, by_status):
        found = found.join(part, "parent_company", "left")
    return found.select(
        "parent_company",
        "hq_country_of_parent",
        "hq_state_of_parent",
        *(F.coalesce(name, F.array().cast(kind)).alias(name) for name, kind in _EMPTY_LISTS.items()),
    )


PARENT_COMPANY_PROFILES_SQL = f"""
SELECT parent_company, hq_country_of_parent, hq_state_of_parent,
  coalesce((SELECT list(DISTINCT company ORDER BY company) FROM violations v
            WHERE v.parent_company = p.parent_company AND company <> p.parent_company), []) AS subsidiaries,
  coalesce((SELECT list({{'penalty_year': penalty_year, 'records': records, 'amount': amount}} ORDER BY penalty_year NULLS FIRST)
            FROM (SELECT parent_company AS name, penalty_year, count(*) AS records,
                         CAST(sum(CASE WHEN regexp_full_match(penalty_amount, '\\$[0-9][0-9,]*')
                                       THEN CAST(replace(substr(penalty_amount, 2), ',', '') AS DECIMAL(38, 0))
                                       ELSE 0 END) AS DECIMAL(38, 0)) AS amount
                  FROM violations GROUP BY ALL) AS y
            WHERE name = p.parent_company), []) AS penalties,
  coalesce((SELECT list({{'status': status, 'studies': studies}} ORDER BY status NULLS FIRST)
            FROM (SELECT sponsor, status, count(*) AS studies FROM ({MERGE_RELEASES_CURRENT_SQL}) AS c GROUP BY ALL) AS s
            WHERE sponsor = p.parent_company), []) AS studies
FROM parent_companies p
"""
