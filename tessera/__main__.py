"""Run one job over a data folder and show its first rows.

    python -m tessera top_viewed_movies /data/tables --rows 20
    python -m tessera word_count /data/tables --write /shared/out/word_count
    python -m tessera --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = [
    "catalog", "ratings", "maintenance", "graph", "text", "readings", "people", "feed", "regression", "streams",
    "quality", "imports", "audience",
]


def jobs() -> dict:
    """Every public ``job(spark, data_dir, ...)`` of the plan modules."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tessera.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet file per raw table")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--write", default=None, help="write the result as Parquet to this new folder")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = inspect.getdoc(available[name]) or ""
            print(f"{name:28s} {doc.splitlines()[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from tessera.session import build_session

    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
