"""ZIP archives: unpacking against Python's zipfile, damaged archives, and staging round trips."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from trialscope.sources import archives, staging


def _brute_force_lines(rows):
    """Expected (archive, member, line_no, value) rows and issues, straight from zipfile."""
    lines, issues = [], []
    for path, content in rows:
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            bad = zf.testzip()
        except Exception:
            issues.append((path, None, "unreadable"))
            continue
        if bad is not None:
            issues.append((path, None, "unreadable"))
            continue
        for info in zf.infolist():
            name = info.filename
            if name.startswith("/") or ".." in name.replace("\\", "/").split("/"):
                issues.append((path, name, "unsafe_member"))
                continue
            if info.is_dir():
                continue
            text = zf.read(info).decode("utf-8", errors="replace")
            pieces = text.split("\n")
            if pieces and pieces[-1] == "":
                pieces = pieces[:-1]
            for i, piece in enumerate(pieces, start=1):
                lines.append((path, name, i, piece[:-1] if piece.endswith("\r") else piece))
    return lines, issues


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_lines_and_issues_match_zipfile(spark, scale):
    path = os.path.join(data_dir(scale), "trial_archives.parquet")
    table = pq.read_table(path).to_pylist()
    expected_lines, expected_issues = _brute_force_lines([(r["path"], r["content"]) for r in table])
    df = spark.read.parquet(path)
    got_lines = [tuple(r) for r in archives.read_archive_lines(df).collect()]
    assert sorted(got_lines, key=_key) == sorted(expected_lines, key=_key)
    got_issues = [tuple(r) for r in archives.corrupt_archives(df).collect()]
    assert sorted(got_issues, key=_key) == sorted(expected_issues, key=_key)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


HEADER = b"Id|Sponsor|Status|Start|Completion|Type|Submission|Conditions|Interventions"


def _archives_df(spark, items):
    now = datetime(2022, 1, 10, tzinfo=timezone.utc)
    rows = [(p, now, len(c), bytearray(c)) for p, c in items.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


def test_made_up_archives(spark):
    # Made-up archives for the test: CRLF endings, no final newline, an unsafe
    # member, a truncated archive and a dataset whose members disagree on headers.
    good = _zip({"a.psv": HEADER + b"\r\nT1|S|Completed|x|Jan 2021|I|x|C|I\r\nT2|S|x|x|x|x|x|x|x"})
    unsafe = _zip({"b.psv": HEADER + b"\nT3|S|x|x|x|x|x|x|x\n", "../evil.psv": b"x\n"})
    truncated = good[: len(good) // 2]
    mixed = _zip({"c.psv": HEADER + b"\nT4|S|x|x|x|x|x|x|x\n", "d.psv": b"Id|Sponsor\nT5|S\n"})
    df = _archives_df(
        spark,
        {
            "archives/registry_2021_a.zip": good,
            "archives/registry_2021_b.zip": unsafe,
            "archives/registry_2021_c.zip": truncated,
            "archives/registry_2021_d.zip": mixed,
        },
    )
    lines = {(r.archive[-5:], r.member, r.line_no): r.value for r in archives.read_archive_lines(df).collect()}
    assert lines[("a.zip", "a.psv", 1)] == HEADER.decode()
    assert lines[("a.zip", "a.psv", 3)] == "T2|S|x|x|x|x|x|x|x"
    assert not any(k[0] == "c.zip" for k in lines) and not any(k[1] == "../evil.psv" for k in lines)
    issues = {(r.path[-5:], r.member, r.reason) for r in archives.corrupt_archives(df).collect()}
    assert issues == {("b.zip", "../evil.psv", "unsafe_member"), ("c.zip", None, "unreadable")}
    staged = staging.staged_rows(archives.read_archive_lines(df))
    datasets = {r.dataset for r in staged.select("dataset").distinct().collect()}
    assert datasets == {"registry_2021_a", "registry_2021_b"}


def test_restaging_one_dataset_leaves_the_others(spark, scratch):
    first = {
        "archives/registry_2020_x.zip": _zip({"x.psv": HEADER + b"\nT1|S|Completed|x|x|x|x|x|x\n"}),
        "archives/registry_2021_y.zip": _zip({"y.psv": HEADER + b"\nT2|S|Completed|x|x|x|x|x|x\n"}),
    }
    dest = os.path.join(scratch, "staged_round_trip")
    staging.stage_archives(_archives_df(spark, first), dest)
    again = {"archives/registry_2020_x.zip": _zip({"x.psv": HEADER + b"\nT9|S|Terminated|x|x|x|x|x|x\n"})}
    staging.stage_archives(_archives_df(spark, again), dest)
    rows = {(r.dataset, r.id, r.status) for r in staging.read_staged(spark, dest).collect()}
    assert rows == {("registry_2020_x", "T9", "Terminated"), ("registry_2021_y", "T2", "Completed")}


def _month_report_by_hand(archive_rows, parents, year="2021"):
    """The line-based archive report computed directly in Python."""
    from collections import Counter

    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    lines, _ = _brute_force_lines([(p, c) for p, c in archive_rows if f"registry_{year}" in p])
    headers = {(a, m): v for a, m, n, v in lines if n == 1}
    body = [v for a, m, n, v in lines if n > 1 and v != headers[(a, m)]]

    def field(v, i):
        pieces = v.split("|")
        return (pieces[i - 1] or None) if len(pieces) >= i else None

    def top(counter, k):
        return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:k]

    out = [("records", None, len(set(body)))]
    out += [("types", t, n) for t, n in Counter(field(v, 6) for v in body).items()]
    tokens = Counter(
        tok for v in body if field(v, 8) is not None for tok in field(v, 8).split(",") if tok.strip() != ""
    )
    out += [("conditions", t, n) for t, n in top(tokens, 5)]
    sponsors = Counter(field(v, 2) for v in body if field(v, 2) not in parents)
    out += [("unlisted_sponsors", s, n) for s, n in top(sponsors, 10)]
    for status, name in (("Completed", "completed_months"), ("Terminated", "terminated_months")):
        counts = Counter(
            field(v, 5)[:3] for v in body
            if field(v, 3) == status and field(v, 5) is not None and year in field(v, 5) and field(v, 5)[:3] in months
        )
        ordered = sorted(counts.items(), key=lambda kv: months.index(kv[0]))[:9]
        out += [(name, m, n) for m, n in ordered]
    return out


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_archive_month_report_matches_direct_computation(spark, scale):
    from trialscope.plans.reports import archive_month_report

    folder = data_dir(scale)
    table = pq.read_table(os.path.join(folder, "trial_archives.parquet")).to_pylist()
    viol = pq.read_table(os.path.join(folder, "violations.parquet"), columns=["parent_company"]).to_pylist()
    parents = {r["parent_company"] for r in viol if r["parent_company"] is not None}
    expected = _month_report_by_hand([(r["path"], r["content"]) for r in table], parents)
    got = archive_month_report(
        spark.read.parquet(os.path.join(folder, "trial_archives.parquet")),
        spark.read.parquet(os.path.join(folder, "violations.parquet")),
    )
    assert sorted(map(tuple, got.collect()), key=_key) == sorted(expected, key=_key)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_staged_rows_match_python_rules(spark, scale):
    from tests.python_rules import classify_files
    from trialscope.schema import REGISTRY_HEADER, REGISTRY_REQUIRED

    path = os.path.join(data_dir(scale), "trial_archives.parquet")
    table = pq.read_table(path).to_pylist()
    lines, _ = _brute_force_lines([(r["path"], r["content"]) for r in table])
    headers: dict[str, set] = {}
    for archive, member, n, value in lines:
        if n == 1:
            headers.setdefault(archive, set()).add(value.lstrip("\ufeff"))
    kept = [(f"{a}\n{m}", n, v) for a, m, n, v in lines if len(headers.get(a, ())) == 1]
    good, _ = classify_files(kept, "", "|", REGISTRY_HEADER, None, REGISTRY_REQUIRED)
    expected = []
    for key, n, *fields in good:
        archive, member = key.split("\n")
        expected.append((archive.rsplit("/", 1)[-1][: -len(".zip")], member, n, *fields))
    got = [tuple(r) for r in staging.staged_rows(archives.read_archive_lines(spark.read.parquet(path))).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)
