"""Run a batch job over a folder of tables and store its result.

    python -m contrail JOB --tables FOLDER [--out PATH] [--format parquet|csv|json] [--show N] [--explain]

JOB is any job of the batch modules (see `python -m contrail --list`).  The
tables are read from FOLDER/<name>.parquet; the result is written to PATH.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from contrail.plans import cleaning, delays, itineraries, messages, models, network, rankings, schedules, serving, sources

MODULES = [rankings, delays, itineraries, cleaning, serving, messages, network, models, schedules, sources]


def batch_jobs() -> dict:
    """Every public function of the batch modules that runs from (spark, folder) alone."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "folder"] and rest_have_defaults:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = batch_jobs()
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("--tables", help="folder holding the tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name}: {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not args.tables:
        parser.error("--tables is required")
    spark = SparkSession.builder.appName(f"contrail-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.explain:
        result.explain("formatted")
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
