"""Command line: list the jobs, or run one and write its result.

    python -m sessionworks list
    python -m sessionworks run channel_month_summary --tables /warehouse/raw --out /warehouse/out/summary

Under ``spark-submit`` the cluster's session settings apply (the web UI is
turned off for these batch runs); ``--out`` is written as Parquet (or
``--format csv``), and without it the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from sessionworks import jobs


def describe(name: str, fn) -> str:
    """First docstring line of the job, or of the report it wraps."""
    from sessionworks.plans import activity, buyers, channels, cohorts, payments, revenue, visits

    doc = fn.__doc__
    if not doc:
        for module in (activity, buyers, channels, cohorts, payments, revenue, visits):
            target = getattr(module, name, None)
            if callable(target) and target.__doc__:
                doc = target.__doc__
                break
    return doc.strip().splitlines()[0].replace("``", "") if doc else ""


def available_jobs() -> dict:
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sessionworks")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding one Parquet dataset per raw table")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--namespace", help="catalog namespace for load jobs (default: a fresh one)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        width = max(len(n) for n in found)
        for name in sorted(found):
            print(f"{name:<{width}}  {describe(name, found[name])}".rstrip())
        return 0
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = (
        SparkSession.builder.appName(f"sessionworks-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    job = found[args.job]
    if args.namespace and "namespace" in inspect.signature(job).parameters:
        result = job(spark, args.tables, namespace=args.namespace)
    else:
        result = job(spark, args.tables)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
