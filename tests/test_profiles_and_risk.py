"""Company profiles, differing counts and termination risks, on small rows made up for the tests."""

from __future__ import annotations

import math
from decimal import Decimal

from tests.test_studies import found, trials
from trialscope.plans import profiles, reports, risk


def test_profiles_keep_penalties_and_studies_apart(spark):
    parents = spark.createDataFrame(
        [("A", "USA", "Ohio"), ("B", None, None), (None, "UK", None)],
        "parent_company string, hq_country_of_parent string, hq_state_of_parent string",
    )
    violations = spark.createDataFrame(
        [("A2", "A", "2001", "$1,000"), ("A2", "A", "2001", "$1,000"), ("A1", "A", "2000", "about $5"), ("A", "A", "2001", "$,5"),
         (None, "A", "2001", None), ("B", "a", "2001", "$7"), ("C", None, "2001", "$7")],
        "company string, parent_company string, penalty_year string, penalty_amount string",
    )
    current = trials(spark, *({"id": str(at), "sponsor": "A", "status": status} for at, status in enumerate(["x", None, "x", "X"])))
    assert found(profiles.parent_company_profiles(parents, violations, current)) == [
        ("A", "USA", "Ohio", ["A1", "A2"], [("2000", 1, Decimal(0)), ("2001", 4, Decimal(2000))], [(None, 1), ("X", 1), ("x", 2)]),
        ("B", None, None, [], [], []),
        (None, "UK", None, [], [], []),
    ]


def test_only_differing_counts_are_reported(spark):
    def study(id, **more):
        return {"release": "2021", "id": id, "type": "Interventional", "sponsor": "S", "conditions": "Pain", **more}

    rows = trials(
        spark, study("1", status="Completed", completion="Mar 2021"), study("1", status="Completed", completion="2021"),
        study(None, type=None, sponsor=None, conditions=" ,Pain"),
    )
    violations = spark.createDataFrame([], "parent_company string")
    assert found(reports.counting_differences(rows, violations)) == sorted([
        ("studies", None, 2, 1, 3), ("types", None, 1, None, 1), ("conditions", " ", 1, 1, None),
        ("unlisted_sponsors", None, 1, None, 1), ("completed_months", "202", 1, 1, None),
    ], key=repr)


def test_risk_follows_how_similar_studies_ended(spark):
    ended = [("bad", "Terminated")] * 30 + [("bad", "completed ")] * 10 + [("good", "Completed")] * 60
    rows = [{"id": f"e{at}", "sponsor": sponsor, "status": status} for at, (sponsor, status) in enumerate(ended)]
    rows += [
        {"id": "1", "sponsor": " BAD", "status": "Recruiting"}, {"id": "2", "sponsor": "good", "status": "suspended"},
        {"id": "3", "status": "Recruiting"}, {"id": "4", "sponsor": "new", "status": "Recruiting", "conditions": ",a,A"},
        {"id": "5", "sponsor": "bad", "status": "Withdrawn"}, {"id": "6", "sponsor": "bad"},
    ]
    got = {row["id"]: row for row in risk.termination_risk(trials(spark, *rows), prior_studies=10).collect()}
    overall = 30.5 / 101
    assert {id: round(row["risk"], 9) for id, row in got.items()} == {
        "1": round((30 + 10 * overall) / 50, 9), "2": round(10 * overall / 70, 9), "3": round(overall, 9), "4": round(overall, 9)
    }
    assert tuple(got["1"])[3:] == ("sponsor", "bad", 0.75)
    assert tuple(got["2"])[3:] == (None, None, None)


def test_risk_averages_the_conditions_of_a_study(spark):
    rows = [{"id": f"e{at}", "conditions": "a", "status": "Terminated"} for at in range(5)]
    rows += [{"id": f"f{at}", "conditions": "b", "status": "Completed"} for at in range(5)]
    rows += [{"id": "1", "conditions": "a, B,", "status": "Recruiting"}]
    assert math.isclose(risk.termination_risk(trials(spark, *rows)).first()["risk"], 0.5)
    assert risk.termination_risk(trials(spark, rows[-1])).first()["risk"] == 0.5
    assert risk.termination_risk(trials(spark)).count() == 0
