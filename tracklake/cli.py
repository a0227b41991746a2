"""Command-line runner: run one job over a data directory and write its result.

    python -m tracklake.cli list
    python -m tracklake.cli run job_table_lineage /data/lake_logs /data/out/lineage [--format parquet]

Jobs are the public functions of the tracklake.plans *_jobs modules that
take (spark, data_dir). The result is written to a new output path; an
existing path is never overwritten.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

import tracklake.plans as plans_package


def available_jobs() -> dict[str, Callable]:
    """Every job function, by name."""
    found: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(plans_package.__path__):
        if not info.name.endswith("_jobs"):
            continue
        module = importlib.import_module(f"tracklake.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tracklake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from tracklake.session import build_session

    spark = build_session(f"tracklake-{args.job}")
    jobs[args.job](spark, args.data_dir).write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
