"""Studies over time, similar names and dated penalties, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from trialscope.operators.similar import one_edit_apart
from trialscope.plans import releases, sponsors, studies
from trialscope.schema import REGISTRY_FIELDS, TRIALS_SCHEMA

DAY = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def trials(spark, *rows):
    """Registry rows; what a row doesn't name is NULL, and all landed on one day."""
    return spark.createDataFrame(
        [[row.get(name, DAY if name == "loaded_at" else None) for name in TRIALS_SCHEMA.names] for row in rows], TRIALS_SCHEMA
    )


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


# ---------------------------------------------------------------- names

def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, one in enumerate(a, 1):
        row, last = [i], row
        for j, other in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (one != other)))
    return row[-1]


def test_one_edit_apart_equals_comparing_all_pairs(spark):
    random = np.random.default_rng(6)
    names = {"".join(random.choice(list("aabé𝄞 "), random.integers(0, 6))) for _ in range(300)}
    expected = [tuple(sorted(pair)) for pair in itertools.combinations(names, 2) if edits(*pair) == 1]
    assert found(one_edit_apart(spark.createDataFrame([(name,) for name in names], "name string"))) == sorted(expected, key=repr)


def test_keys_of_similar_names_are_never_broadcast(spark):
    # The planner takes the keys of these names for as small as the names themselves.
    pairs = one_edit_apart(spark.createDataFrame([("acme",), ("acne",), ("acm",)], "name string"))
    assert found(pairs) == [("acm", "acme"), ("acme", "acne")]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_similar_sponsors_ignore_case_quotes_and_spacing(spark):
    rows = [{"sponsor": name} for name in ("Acme  Ltd", '"acme ltd"', " Acne Ltd", None, "", "Amce Ltd")]
    assert found(sponsors.similar_sponsor_names(trials(spark, *rows))) == [("acme ltd", "acne ltd", 2, 1)]


def test_normal_forms_of_conditions(spark):
    rows = trials(spark, *({"release": "2021", "conditions": text} for text in ("Pain, pain,pain", "PAIN, ", None, " pain")))
    # ' pain' and no other spelling occurs twice.
    assert found(releases.condition_tokens_normalized(rows)) == [("", 1, 1, " ", 1), ("pain", 5, 4, " pain", 2)]


# ---------------------------------------------------------------- durations and kinds

def test_durations_of_completed_studies(spark):
    def study(kind, start, end, status="Completed"):
        return {"release": "2021", "type": kind, "start": start, "completion": end, "status": status}

    rows = trials(
        spark,
        study("A", "Nov 2019", "Feb 2020"), study("A", "Jan 2020", "Jan 2020"), study("A", "Jan 2020", "Jan 2021"),
        study("A", "Jan 2020", "May 2020"), study("A", "Feb 2020", "Jan 2020"),
        study("B", "Feb 2020", "Jan 2020"), study(None, "Jan 2020", "Mar 2020"),
        study("A", "Jan 2020", "March 2021"), study("A", "jan 2020", "Mar 2021"), study("A", "Jan 2020", "Mar 2021\n"),
        study("C", "Jan 2020", "Mar 2020", "completed"), study("C", None, "Mar 2020"),
    )
    assert found(studies.study_durations(rows)) == [("A", 4, 4.75, 3.5, 1), ("B", 0, None, None, 1), (None, 1, 2.0, 2.0, 0)]


def test_kinds_of_intervention_per_condition(spark):
    def study(id, conditions, interventions):
        return {"release": "2021", "id": id, "conditions": conditions, "interventions": interventions}

    rows = trials(
        spark,
        study("1", "Pain,Pain, ,Flu", "Drug: A, Drug: B: C,Device : D,none, : E"),
        study("1", "Pain", "Drug: Z"), study("2", "Pain", "Drug:"), study(None, "Pain", "Drug: A"), study("3", None, "Drug: A"),
        study("4", " Pain", None),
    )
    assert found(studies.condition_intervention_kinds(rows)) == [
        ("Flu", "Device", 1), ("Flu", "Drug", 1), ("Pain", "Device", 1), ("Pain", "Drug", 2)
    ]


def test_related_conditions_are_ranked_by_studies(spark):
    def study(id, conditions):
        return {"release": "2021", "id": id, "conditions": conditions}

    rows = trials(spark, study("1", "a,b,b, ,c"), study("1", "b,a"), study("2", "a,b"), study("3", "a,d"), study(None, "a,c"), study("4", "e"))
    assert found(studies.related_conditions(rows, k=2)) == [
        ("a", 1, "b", 2), ("a", 2, "c", 1), ("b", 1, "a", 2), ("b", 2, "c", 1), ("c", 1, "a", 1), ("c", 2, "b", 1), ("d", 1, "a", 1)
    ]


def test_running_studies_have_no_gaps(spark):
    def study(start, end, kind="A"):
        return {"type": kind, "start": start, "completion": end}

    rows = trials(spark, study("Nov 2019", "Feb 2020"), study("Nov 2019", "Nov 2019"), study("Feb 2020", "Feb 2020"),
                  study("Feb 2020", "Jan 2020"), study("Jan 0000", "Jan 2020"), study("Jan 2020", None), study("May 2020", "May 2020", None))
    assert found(studies.running_studies_per_month(rows)) == [
        ("A", dt.date(2019, 11, 1), 2, 1, 2), ("A", dt.date(2019, 12, 1), 0, 0, 1), ("A", dt.date(2020, 1, 1), 0, 0, 1),
        ("A", dt.date(2020, 2, 1), 1, 2, 2), (None, dt.date(2020, 5, 1), 1, 1, 1),
    ]


def test_profile_of_a_field(spark):
    values = [None, "", " \u2003", " a", "b", "b", " a", "c\u00a0"]
    profile = releases.release_column_profile(trials(spark, *({"release": "2021", "sponsor": value} for value in values)))
    rows = {row[1]: row[2:] for row in map(tuple, profile.collect())}
    assert len(rows) == 9 and rows["sponsor"] == (8, 1, 2, 3, 5, " a", 2) and rows["id"] == (8, 8, 0, 0, 0, None, 0)


# ---------------------------------------------------------------- penalties

def test_penalties_before_a_study(spark):
    current = trials(
        spark,
        {"id": "1", "sponsor": "P", "start": "Mar 2020"}, {"id": "2", "sponsor": "P", "start": "Jan 2010"},
        {"id": "3", "sponsor": "Q", "start": "Mar 2020"}, {"id": "4", "sponsor": "R", "start": "Mar 2020"},
        {"id": "5", "sponsor": "P", "start": "March 2020"}, {"id": "6", "sponsor": "P", "start": "Jan 0000"},
        {"id": "7", "sponsor": None, "start": "Mar 2020"}, {"id": "8", "sponsor": "P", "start": "Mar 2020"},
    )
    dates = ["20200229", "20200229", "20200301", "20190230", "2019-1-1", None, "20150101"]
    penalties = [("P", date) for date in dates] + [("Q", None), (None, "20100101")] + [("P", "20100102")] * 1000
    march, january = dt.date(2020, 3, 1), dt.date(2010, 1, 1)
    assert found(studies.penalties_before_study(current, spark.createDataFrame(penalties, "parent_company string, penalty_date string"))) == [
        ("1", "P", march, dt.date(2020, 2, 29), 1003), ("2", "P", january, None, 0),
        ("3", "Q", march, None, 0), ("8", "P", march, dt.date(2020, 2, 29), 1003),
    ]


# ---------------------------------------------------------------- history

HISTORY = [
    {"id": "1", "status": "a", "release": "2018"}, {"id": "1", "status": "a", "release": "2019"},
    {"id": "1", "status": "b", "release": "2020"}, {"id": "1", "status": "a", "release": "2021"},
    {"id": "2", "status": "a", "release": "2018"}, {"id": "2", "status": "a", "release": "2020"},
    {"id": "2", "status": "a", "release": "2021"}, {"id": "2", "status": "a", "release": "2021"},
    {"id": "3", "status": "a", "release": "2019"}, {"id": "3", "status": "b", "release": "2019"},
    {"id": None, "status": "a", "release": "2019"},
]


@pytest.mark.parametrize("order", [None, ("2018", "2019", "2020", "2021"), ("2021", "2018", "2020", "2019", "2018")])
def test_history_does_not_depend_on_the_order_of_releases(spark, scratch, order):
    path = f"{scratch}/history_{'_'.join(order or ['together'])}"
    rows = trials(spark, *HISTORY)
    for release in order or [None]:
        studies.extend_history(spark, path, rows if release is None else rows.where(rows["release"] == release), buckets=3)
    history = studies.read_history(spark, path)
    assert history.columns == [*REGISTRY_FIELDS, "from_release", "to_release", "is_current"]
    assert found(history.select("id", "status", "from_release", "to_release", "is_current")) == [
        ("1", "a", "2018", "2019", False), ("1", "a", "2021", "2021", True), ("1", "b", "2020", "2020", False),
        ("2", "a", "2018", "2018", False), ("2", "a", "2020", "2021", True), ("3", "b", "2019", "2019", False),
    ]


def test_a_release_without_a_study_it_had_before_forgets_it(spark, scratch):
    path = f"{scratch}/history_corrected"
    for rows in ([{"id": "1", "release": "2020"}, {"id": "2", "release": "2020"}], [{"id": "2", "release": "2020"}]):
        studies.extend_history(spark, path, trials(spark, *rows), buckets=3)
    assert [row["id"] for row in studies.read_history(spark, path).collect()] == ["2"]


# ---------------------------------------------------------------- archived against published records

def test_archive_audit_tells_lost_from_altered_studies(spark):
    fields = ", ".join(f"`{name}` string" for name in REGISTRY_FIELDS)
    archived = [("1", "a"), ("1", "a"), ("2", "a"), ("3", ""), ("4", "a"), ("4", "b"), (None, "x"), ("6", "a|b")]
    staged = spark.createDataFrame(
        [("registry_2021_x", id, sponsor, *[None] * 7) for id, sponsor in archived] + [("other", "9", *[None] * 8)],
        f"dataset string, {fields}",
    )
    published = [("1", "a"), ("3", None), ("4", "a"), ("5", "a"), (None, "y"), ("6", "a")]
    rows = trials(spark, *({"release": "2021", "id": id, "sponsor": sponsor} for id, sponsor in published))
    assert found(releases.archive_load_audit(staged, rows)) == [
        ("2021", "2", 1, 0, "not_published"), ("2021", "4", 2, 1, "differs"), ("2021", "5", 0, 1, "not_archived"),
        ("2021", "6", 1, 1, "differs"), (None, "9", 1, 0, "not_published"),
    ]
