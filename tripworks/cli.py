"""Command line: run one job over a data folder and write its result.

    spark-submit --py-files tripworks.zip -m tripworks <job> <data-folder> [<output>]
    python -m tripworks revenue_report <green> <yellow> <output>
    python -m tripworks --list

With an output path the result is written there as Parquet (overwriting);
without one, the first rows are printed. A build whose data tests fail with
severity ``error`` still writes its result, and then exits with status 1. The session comes from the
launcher (``spark-submit`` settings, or a local session when run directly).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripworks.jobs import checks, lake, reports, streams, tips, warehouse
from tripworks.session import use_utc

JOB_MODULES = (warehouse, reports, checks, lake, streams, tips)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job: a public function of (spark, root, ...) returning a DataFrame."""
    out = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and \
                    sig.return_annotation in ("DataFrame", DataFrame):
                out[name] = fn
    return out


# Jobs that build the warehouse and test it -> the part of the build they return.
BUILDS = {"monthly_zone_revenue": "mart", "trip_data_tests": "tests"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripworks", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("report", nargs="?", help="revenue_report only: where to write the report")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            first = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {first[0] if first else ''}")
        return 0
    single = args.job == "revenue_report"
    if not (args.report if single else args.job in available and args.root and not args.report):
        parser.error("give a listed job and a data folder, or revenue_report and its three paths")
    spark = SparkSession.builder.appName(f"tripworks {args.job}").getOrCreate()
    if single:
        use_utc(spark)
        reports.revenue_report(spark, args.root, args.output, args.report)
        return 0
    failed = False
    if args.job in BUILDS:
        built = warehouse.build(spark, args.root, stop_on_error=False)
        result = getattr(built, BUILDS[args.job])
        failed = not built.tests.where("status = 'error'").isEmpty()
    else:
        result = available[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    if failed:
        print("data tests failed with severity error; see trip_data_tests", file=sys.stderr)
    return int(failed)


if __name__ == "__main__":
    sys.exit(main())
