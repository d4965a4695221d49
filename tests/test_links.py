"""Ownership resolution against a direct walk of the links."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from trialscope.plans.violations import ultimate_parent


def _walk(rows):
    """Expected (parent, ultimate, hops) by following owners one step at a time."""
    owners: dict[str, str] = {}
    for company, parent in rows:
        if company is not None and parent is not None and company != parent:
            owners[company] = min(owners.get(company, parent), parent)
    result = []
    for start in sorted({p for _, p in rows if p is not None}):
        path = [start]
        seen = {start: 0}
        while path[-1] in owners and owners[path[-1]] not in seen:
            seen[owners[path[-1]]] = len(path)
            path.append(owners[path[-1]])
        if path[-1] in owners:
            cycle = path[seen[owners[path[-1]]]:]
            top = min(cycle)
        else:
            top = path[-1]
        result.append((start, top, path.index(top)))
    return result


def _violations(spark, pairs):
    return spark.createDataFrame(pairs, "company string, parent_company string")


def test_chains_cycles_and_several_parents(spark):
    pairs = [
        ("A", "B"), ("B", "C"), ("C", "D"),  # chain A -> B -> C -> D
        ("X", "Y"), ("Y", "X"),  # mutual pair
        ("P", "Q"), ("Q", "R"), ("R", "S"), ("S", "Q"),  # tail into a 3-cycle
        ("M", "N"), ("M", "L"),  # two parents: the smaller (L) owns M
        ("Z", "Z"),  # a parent penalised under its own name
        ("A", "B"),  # a repeated row
        (None, "K"), ("K", None),
    ]
    got = sorted(tuple(r) for r in ultimate_parent(_violations(spark, pairs)).collect())
    assert got == sorted(_walk(pairs))
    as_dict = {p: (u, h) for p, u, h in got}
    assert as_dict["B"] == ("D", 2)
    assert as_dict["X"] == ("X", 0) and as_dict["Y"] == ("X", 1)
    assert as_dict["Q"] == ("Q", 0) and as_dict["S"] == ("Q", 1) and as_dict["R"] == ("Q", 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_walk_on_tables(spark, scale):
    path = os.path.join(data_dir(scale), "violations.parquet")
    rows = pq.read_table(path, columns=["company", "parent_company"]).to_pylist()
    pairs = [(r["company"], r["parent_company"]) for r in rows]
    got = sorted(tuple(r) for r in ultimate_parent(spark.read.parquet(path)).collect())
    assert got == sorted(_walk(pairs))
