"""Command line: run one job over a folder of tables.

    python -m caseworks dashboard /data/caseload
    python -m caseworks replay_commands /data/caseload --output /data/out/cases
    python -m caseworks --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from caseworks.plans import jobs


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "replay_output"
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="caseworks", description="Run a caseload job over a folder of Parquet tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("location", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet to this path instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.location:
        parser.error(f"unknown job {args.job!r} or missing location")
    from caseworks.session import build_session

    spark = build_session(args.master)
    result = table[args.job](spark, args.location)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
