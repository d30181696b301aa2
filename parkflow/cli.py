"""Command line: run one job over a data folder and write its result as Parquet.

    python -m parkflow <job> <data folder> <output folder> [--master local[8]]
    python -m parkflow --list

Jobs are the `run_*` functions of the operator, plan and streaming modules, named without
the prefix (for example `daily_ticket_summary` or `stream_entries`).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .operators import desk, exits, ingest, listings, occupancy, profile, sessions, shifts, sweeps, tickets
from .plans import daily, dashboard, desk_outcomes, desk_replay, shift_close, spot_replacement, ticket_rebuild
from .streaming import entries, lifecycle, overstays, traffic

MODULES = [tickets, sessions, occupancy, shifts, ingest, exits, desk, profile, listings, sweeps, daily, dashboard, desk_replay,
           shift_close, ticket_rebuild, desk_outcomes, spot_replacement, entries, traffic, overstays, lifecycle]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the library by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("run_") and callable(fn) and getattr(fn, "__module__", None) == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parkflow", description="Run a parking analytics job on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data", nargs="?", help="folder holding the parking tables")
    parser.add_argument("output", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(registry))
        return 0
    if not (args.job and args.data and args.output) or args.job not in registry:
        parser.error("give a known job, a data folder and an output folder (see --list)")
    builder = SparkSession.builder.appName(f"parkflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    registry[args.job](spark, args.data).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
