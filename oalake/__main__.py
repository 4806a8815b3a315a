"""Run one job from the command line.

    python -m oalake JOB ROOT [--as-of "2024-01-31 00:00:00"] [--warehouse DIR]
                              [--feed-root DIR] [--output DIR] [--show N] [--master local[*]]

``JOB`` is a job name from ``oalake.plans`` (for example ``log_oa_rates``),
``ROOT`` the folder holding the input tables.  The result is written as Parquet
to ``--output`` if given, else its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from oalake.plans import corpus, feeds, history, identifiers, journals, queues, scrapes, usage

MODULES = [corpus, feeds, history, identifiers, journals, queues, scrapes, usage]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    return None


def job_names() -> list[str]:
    names = set()
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m oalake", description="Run one oalake job.")
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--as-of", help="run time, e.g. '2024-01-31 00:00:00'")
    parser.add_argument("--warehouse", help="folder of published tables and series")
    parser.add_argument("--feed-root", help="folder for feed files and their manifest")
    parser.add_argument("--output", help="write the result here")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the output; CSV has a header")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    fn = find_job(args.job)
    if fn is None or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; try 'list'")
    from pyspark.sql import SparkSession

    from oalake.session import build_session
    from oalake.sources.csv import write_csv
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master, f"oalake-{args.job}")
    params = inspect.signature(fn).parameters
    kwargs = {}
    for option, name in [("as_of", "as_of"), ("warehouse", "warehouse"), ("feed_root", "feed_root")]:
        value = getattr(args, option)
        if value is not None:
            if name not in params:
                parser.error(f"{args.job} takes no --{option.replace('_', '-')}")
            kwargs[name] = value
    result = fn(spark, args.root, **kwargs)
    if args.output and args.format == "csv":
        write_csv(result, args.output, mode="errorifexists")
    elif args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
