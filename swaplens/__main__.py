"""Command line: run one job and write its result.

    python -m swaplens <job> <tables_dir> <output_path> [--format parquet|csv] [--clean-swaps <folder>]
    python -m swaplens --list

The session takes its settings from ``spark-submit``/``spark-defaults``;
``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import CLEAN_SWAPS, build_session

NOT_JOBS = {"facts_from", "default_table_path", "missing_coin_rows"}


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and name not in NOT_JOBS}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="swaplens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--clean-swaps", help="clean swap table that reports read and swaps_incremental_upsert fills")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not (args.tables_dir and args.output):
        parser.error("give a job from --list, a tables folder and an output path")
    spark = build_session(f"swaplens-{args.job}")
    if args.clean_swaps:
        spark.conf.set(CLEAN_SWAPS, args.clean_swaps)
    result = registry[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
