"""Command line: list the ready-made queries and jobs, or run one.

    python -m emporion list
    python -m emporion run kpi_summary /data/raw                 # print rows
    python -m emporion run fact_rfm /data/raw --out /data/rfm    # write Parquet
    python -m emporion run kpi_summary /data/raw --explain       # show the plan

Spark settings come from the usual places (``spark-submit --conf``,
``spark-defaults.conf``); the session is created with whatever they say,
without the web UI.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from emporion.plans import jobs, queries
from emporion.streaming import clickstream, visits


def available() -> dict[str, callable]:
    """Every public function of the form ``f(spark, data_dir)``, in the order
    the modules define them (staging first, end-to-end jobs last)."""
    out = {}
    for module in (queries, jobs, clickstream, visits):
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and not extra_required:
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="emporion", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list queries and jobs")
    run = sub.add_parser("run", help="run one query or job")
    run.add_argument("name")
    run.add_argument("data_dir", help="folder with one <table>.parquet per raw table")
    run.add_argument("--out", help="write the result as Parquet here (a new folder)")
    run.add_argument("--rows", type=int, default=50, help="rows to print when not writing")
    run.add_argument("--explain", action="store_true",
                     help="print the formatted physical plan (scans, pushed filters, shuffles) instead of running")
    args = parser.parse_args(argv)

    found = available()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.name not in found:
        print(f"unknown query {args.name!r}; see `python -m emporion list`", file=sys.stderr)
        return 2
    spark = (
        SparkSession.builder.appName(f"emporion-{args.name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    df = found[args.name](spark, args.data_dir)
    if args.explain:
        df.explain("formatted")
    elif args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
