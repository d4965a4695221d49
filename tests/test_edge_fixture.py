"""Golden results on a small hand-written registry and penalty table with every awkward case.

The rows are made up for the test: a repeated row, a reused id and a NULL id;
NULL and unlisted types; empty, padded and repeated condition tokens; NULL
keys on both sides; a quoted comma; a status that merely contains
``Completed``; months whose alphabetical and calendar orders differ; a
completion label with no month; repeated penalty rows.
"""

from __future__ import annotations

import pytest

from trialscope.plans import registry, violations

TRIALS = """\
T01|North University|Completed|x|Jan 2021|Interventional|x|Asthma,Obesity
T02|North University|Completed|x|Feb 2021|Observational|x|Asthma
T02|North University|Completed|x|Feb 2021|Observational|x|Asthma
T02|City Hospital|Terminated|x|Mar 2021|Interventional|x|Stroke, Asthma
T03|Acme Pharma|Completed|x|Apr 2021|Interventional|x|Asthma,,Stroke,
T04|Birch Labs, Inc.|Completed|x|Dec 2021|Observational [Patient Registry]|x|
T05||Completed|x|Jan 2020|Expanded Access|x|Pain,Pain
T06|acme pharma|Not Completed|x|Jan 2021|Interventional|x|Obesity
T07|City Hospital|Completed|x|2021|Other|x|Stroke
|City Hospital|Recruiting|x|||x|Asthma
T08|Acme Pharma|Terminated|x|Nov 2021|Interventional|x|Obesity
"""

VIOLATIONS = [
    ("Acme East", "Acme Pharma", "kickbacks and bribery", "USA", "Illinois"),
    ("Acme East", "Acme Pharma", "kickbacks and bribery", "USA", "Illinois"),
    ("Acme West", "Acme Pharma", None, "USA", "Illinois"),
    ("Birch One, LLC", "Birch Labs, Inc.", "bribery", "USA", "Illinois"),
    ("Cedar", "Cedar Group", "Bribery", "USA", "Illinois"),
    ("Dune", "Dune Group", "bribery", "USA", "Ohio"),
    ("Elm", "Elm Group", "bribery", "Canada", "Illinois"),
    ("Orphan", None, "fraud", "USA", "Texas"),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = []
    for line in TRIALS.splitlines():
        f = [v if v != "" else None for v in line.split("|")]
        rows.append((f[0], f[1], f[2], None, f[4], f[5], None, f[7], None, "2021", "fixture.psv", None))
    trials = spark.createDataFrame(
        rows,
        "id string, sponsor string, status string, start string, completion string, type string, "
        "submission string, conditions string, interventions string, release string, source_file string, "
        "loaded_at timestamp",
    )
    viol = spark.createDataFrame(
        VIOLATIONS,
        "company string, parent_company string, secondary_offense string, hq_country_of_parent string, "
        "hq_state_of_parent string",
    )
    return trials, viol


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_study_counts(tables):
    trials, _ = tables
    assert rows(registry.study_count(trials)) == [(8,)]
    assert rows(registry.study_count_with_null(trials)) == [(9,)]
    assert rows(registry.study_count_records(trials)) == [(10,)]


def test_types(tables):
    trials, _ = tables
    assert rows(registry.type_frequencies(trials)) == [
        ("Interventional", 5), ("Observational", 2), ("Expanded Access", 1),
        ("Observational [Patient Registry]", 1), ("Other", 1), (None, 1),
    ]
    assert rows(registry.type_frequencies_listed(trials)) == [
        ("Interventional", 5), ("Observational", 2), ("Expanded Access", 1), ("Observational [Patient Registry]", 1),
    ]


def test_conditions(tables):
    trials, _ = tables
    assert rows(registry.top_conditions(trials)) == [("Asthma", 5), ("Obesity", 3), ("Stroke", 3), ("", 2), ("Pain", 2)]
    assert rows(registry.top_conditions_nonblank(trials)) == [
        ("Asthma", 5), ("Obesity", 3), ("Stroke", 3), ("Pain", 2), (" Asthma", 1),
    ]


def test_unlisted_sponsors(tables):
    trials, viol = tables
    assert rows(registry.top_unlisted_sponsors(trials, viol)) == [
        ("City Hospital", 3), ("North University", 3), ("acme pharma", 1),
    ]
    assert rows(registry.top_unlisted_sponsors_with_null(trials, viol)) == [
        ("City Hospital", 3), ("North University", 3), ("acme pharma", 1), (None, 1),
    ]


def test_months(tables):
    trials, _ = tables
    assert rows(registry.completed_by_month(trials)) == [
        (None, "202", 1), (1, "Jan", 1), (2, "Feb", 2), (4, "Apr", 1), (12, "Dec", 1),
    ]
    assert rows(registry.completed_by_label(trials)) == [
        ("2021", 1), ("Apr 2021", 1), ("Dec 2021", 1), ("Feb 2021", 2), ("Jan 2021", 2),
    ]
    assert rows(registry.completed_first_months(trials)) == [(1, "Jan", 1), (2, "Feb", 2), (4, "Apr", 1), (12, "Dec", 1)]
    assert rows(registry.terminated_first_months(trials)) == [(3, "Mar", 1), (11, "Nov", 1)]
    assert rows(registry.completed_interventional_by_label(trials)) == [("Apr 2021", 1), ("Jan 2021", 2)]


def test_penalty_screens(tables):
    _, viol = tables
    assert rows(violations.parents_by_offense(viol)) == [
        ("Birch Labs, Inc.", "bribery"), ("Acme Pharma", "kickbacks and bribery"),
    ]
    assert rows(violations.records_per_parent(viol)) == [
        ("Acme Pharma", 3), ("Birch Labs, Inc.", 1), ("Cedar Group", 1), ("Dune Group", 1), ("Elm Group", 1), (None, 0),
    ]


def test_empty_input(tables):
    trials, viol = tables
    empty = trials.limit(0)
    assert rows(registry.study_count(empty)) == [(0,)]
    assert rows(registry.top_conditions(empty)) == []
    assert rows(registry.top_unlisted_sponsors(empty, viol.limit(0))) == []
    assert rows(registry.completed_first_months(empty)) == []


def test_month_lookup_round_trip(spark):
    from pyspark.sql import functions as F

    from trialscope.functions.text import month_name, month_number

    labels = spark.createDataFrame([("Jan",), ("Sep",), ("Dec",), ("jan",), ("Sept",), (None,)], "m string")
    got = labels.select("m", month_number("m").alias("no")).select("m", "no", month_name(F.col("no")).alias("back"))
    rows = {r.m: (r.no, r.back) for r in got.collect()}
    assert rows["Jan"] == (1, "Jan") and rows["Sep"] == (9, "Sep") and rows["Dec"] == (12, "Dec")
    assert rows["jan"] == (None, None) and rows["Sept"] == (None, None) and rows[None] == (None, None)
