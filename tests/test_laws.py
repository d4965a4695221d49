"""Laws between analyses, estimate bounds, independence from partitioning, and plan shapes."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from trialscope.plans import registry, releases, sponsors


@pytest.fixture(scope="module")
def odd_tables(spark):
    d = data_dir("odd")
    return spark.read.parquet(os.path.join(d, "trials.parquet")), spark.read.parquet(os.path.join(d, "violations.parquet"))


def one(df):
    return df.collect()[0][0]


def test_count_laws(odd_tables):
    trials, viol = odd_tables
    a, b, c = (one(f(trials)) for f in (registry.study_count, registry.study_count_with_null, registry.study_count_records))
    assert a <= b <= a + 1 and b <= c
    total = trials.where("release = '2021'").count()
    assert sum(r.n for r in registry.type_frequencies(trials).collect()) == total
    parents = {r.parent_company for r in viol.select("parent_company").collect()}
    assert not {r.sponsor for r in registry.top_unlisted_sponsors(trials, viol).collect()} & parents
    labels = {r.completion: r.n for r in registry.completed_by_label(trials).collect()}
    for r in registry.completed_interventional_by_label(trials).collect():
        assert r.n <= labels[r.completion]


def test_per_release_views_agree_with_single_release(odd_tables):
    trials, viol = odd_tables
    per_release = releases.completed_by_month_per_release(trials).where("release = '2021'").drop("release")
    assert sorted(map(tuple, per_release.collect()), key=str) == sorted(
        map(tuple, registry.completed_by_month(trials, "2021", "2021").collect()), key=str
    )
    ranked = sponsors.top_unlisted_sponsors_per_release(trials, viol).where("release = '2021'").orderBy("rank")
    assert [(r.sponsor, r.n) for r in ranked.collect()] == [tuple(r) for r in registry.top_unlisted_sponsors(trials, viol).collect()]


def test_results_do_not_depend_on_partitioning(odd_tables):
    trials, viol = odd_tables
    for parts in (1, 7):
        shuffled = trials.repartition(parts)
        assert [tuple(r) for r in registry.top_conditions(shuffled).collect()] == [
            tuple(r) for r in registry.top_conditions(trials).collect()
        ]
        assert [tuple(r) for r in registry.top_unlisted_sponsors_with_null(shuffled, viol).collect()] == [
            tuple(r) for r in registry.top_unlisted_sponsors_with_null(trials, viol).collect()
        ]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(odd_tables):
    trials, viol = odd_tables
    top = registry.top_unlisted_sponsors(trials, viol)
    plan = _plan(top)
    assert "TakeOrderedAndProject" in plan and "LeftAnti" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "EqualTo(release,2021)" in plan
    assert "ReadSchema: struct<sponsor:string,release:string>" in plan
    for df in (registry.top_conditions(trials), registry.completed_by_month(trials), releases.studies_per_release(trials)):
        text = _plan(df)
        assert "Python" not in text


def test_release_filter_reaches_the_scan(odd_tables):
    trials, _ = odd_tables
    text = registry.study_count(trials.select("id", "release"))._jdf.queryExecution().sparkPlan().toString()
    assert "EqualTo(release,2021)" in text


def test_top_k_keeps_window_partial_limit(odd_tables):
    trials, viol = odd_tables
    text = sponsors.top_unlisted_sponsors_per_release(trials, viol)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_skewed_sponsor_is_counted_whole(spark):
    # Made-up rows: one sponsor holds most of the rows.
    rows = [("T%05d" % i, "Hot Sponsor" if i % 3 else f"S{i % 17}", "2021") for i in range(3000)]
    trials = spark.createDataFrame(rows, "id string, sponsor string, release string")
    viol = spark.createDataFrame([("X", "Other Parent")], "company string, parent_company string")
    top = registry.top_unlisted_sponsors(trials.repartition(8), viol).collect()
    assert top[0].sponsor == "Hot Sponsor" and top[0].n == 2000
    assert sum(r.n for r in registry.sponsor_counts(trials.repartition(8)).collect()) == 3000


# Unicode White_Space code points.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def _normal_form(name: str) -> str:
    text = name.strip(WHITE_SPACE).strip('"').strip(WHITE_SPACE)
    out, in_space = [], False
    for ch in text:
        if ch in WHITE_SPACE:
            if not in_space:
                out.append(" ")
            in_space = True
        else:
            out.append(ch)
            in_space = False
    return "".join(out).lower()


def test_name_normal_form_matches_python(spark):
    import random

    from trialscope.functions.text import name_normal_form

    # Made-up organisation names for the test, with quotes, mixed case and odd white space.
    rng = random.Random(11)
    alphabet = ["A", "c", "m", "E", '"', " ", "\t", "\xa0", "\u3000", "\u2009", ",", "\x1c"]
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for row in df.select("name", name_normal_form("name").alias("normal")).collect():
        assert row.normal == _normal_form(row.name), repr(row.name)
