"""Run one named job from the command line.

    python -m serieslake JOB DATA_DIR [--show N] [--master local[*]] [--checkpoint-dir DIR]
    python -m serieslake --list

``DATA_DIR`` holds the raw tables as ``<name>.parquet``.  Jobs that write
tables put them under the checkpoint folder (``spark.checkpoint.dir``, or
``--checkpoint-dir``); the result is shown on the console.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from serieslake import runs
from serieslake.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == runs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m serieslake", description="Run a serieslake job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for written tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    jobs[args.job](spark, args.data_dir).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
