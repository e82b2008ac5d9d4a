"""Command-line runner: ``python -m eventmart JOB FOLDER [--output PATH] [--show N]``.

Runs one job of ``eventmart.jobs`` over a folder holding the ``raw_events``,
``raw_batches`` and ``country_codes`` Parquet data sets, then shows the first
rows or writes the whole result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from eventmart import jobs, session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="eventmart", description=__doc__)
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("folder", help="folder with raw_events, raw_batches and country_codes Parquet data sets")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = session.build_session(args.master)
    result = catalog[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
