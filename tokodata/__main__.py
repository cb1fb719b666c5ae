"""Run one job over a folder of tables from the command line.

    python -m tokodata list
    python -m tokodata sales_by_category /data/warehouse --show 20
    python -m tokodata apply_change_log /data/warehouse --out /shared/results/changes --format parquet

With spark-submit the session comes from the submit options; otherwise a local
session is built (`--master`). Jobs are the `run_<job>` functions of the plans
and streaming modules.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tokodata.plans import approx, dashboard, exports, feed, listings, maintenance, quality, reports
from tokodata.session import CLUSTER, build_session
from tokodata.streaming import change_stream, feed_stream, live_kpis

MODULES = (reports, listings, quality, exports, maintenance, feed, approx, dashboard, live_kpis, feed_stream, change_stream)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_"):
                found[name.removeprefix("run_")] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tokodata", description="Run a warehouse job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here (a new folder)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    parser.add_argument("--cluster", action="store_true", help="apply the settings meant for a large cluster")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing table folder; see 'list'")

    active = SparkSession.getActiveSession()
    spark = active or build_session(args.master, extra=CLUSTER if args.cluster else None)
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.format(args.format).mode("errorifexists").save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
