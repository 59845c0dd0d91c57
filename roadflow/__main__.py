"""Run one job from the command line.

    python -m roadflow list
    python -m roadflow <job> <tables_dir> [--output PATH] [--show N] [--master URL]

The job's result is written as Parquet to ``--output`` (replacing it), or its
first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from roadflow.plans import enrichment, forecasting, history, legacy, quality, reports, timeseries
from roadflow.session import build_session

MODULES = [enrichment, reports, quality, legacy, timeseries, forecasting, history]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name in getattr(module, "__dict__", {}):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "base_dir") and \
                        code.co_argcount - len(fn.__defaults__ or ()) == 2:
                    jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="roadflow")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--driver-memory", help="driver heap for local runs, e.g. 16g")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables:
        parser.error("unknown job or missing tables folder; try: python -m roadflow list")
    spark = build_session(f"roadflow-{args.job}", master=args.master, driver_memory=args.driver_memory)
    result = jobs[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
