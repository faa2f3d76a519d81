"""Command line: run one job over a folder of tables.

    python -m flyby <job> <tables_dir> [--out PATH] [--format parquet|csv|json] [--show N]

``<job>`` is any function of :mod:`flyby.plans.jobs` or
:mod:`flyby.plans.stream_jobs` (``python -m flyby --list`` prints them).
The result is written to ``--out`` (replacing it) and/or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from flyby.config import build_session
from flyby.plans import jobs, stream_jobs


def available_jobs() -> dict:
    out = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flyby", description="Run a flyby job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = build_session()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
