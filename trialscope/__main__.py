"""Run one job over a folder of tables and print its rows.

    python -m trialscope top_unlisted_sponsors /data/registry_tables
    python -m trialscope refresh_current_report /data/registry_tables --set target=/data/current --set year=2022
    python -m trialscope --list
"""

from __future__ import annotations

import argparse
import inspect

from trialscope.plans import jobs
from trialscope.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m trialscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the tables as Parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in job_names() or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    given = dict(one.partition("=")[::2] for one in args.set)
    unknown = given.keys() - list(inspect.signature(getattr(jobs, args.job)).parameters)[2:]
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session()
    getattr(jobs, args.job)(spark, args.tables_dir, **given).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
