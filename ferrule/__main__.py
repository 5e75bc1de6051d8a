"""Command line: list the jobs, or run one over a folder of tables.

    python -m ferrule list
    python -m ferrule run station_pagerank /data/tables --out /data/results/pagerank
    python -m ferrule run word_count /data/tables --show 20

A job is any function in ``ferrule.plans`` taking ``(spark, base_dir)``.  ``--out``
writes the result as Parquet; ``--show`` prints its first rows.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import ferrule.plans


def jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(ferrule.plans.__path__):
        module = importlib.import_module(f"ferrule.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ferrule")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None, help="Spark master; default: the environment's, else local[*]")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m ferrule list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from ferrule.session import local_session

    if args.master and not args.master.startswith("local"):
        spark = SparkSession.builder.master(args.master).appName(f"ferrule-{args.job}").getOrCreate()
    elif args.master:
        spark = local_session(cores=args.master[6:-1] or "*")
    else:
        spark = SparkSession.getActiveSession() or local_session()
    result = available[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
