"""Command line: run one job over a folder of input tables and store its result as Parquet.

    python -m climetrics JOB DATA_DIR OUTPUT [--master local[8]]
    python -m climetrics --list
"""

from __future__ import annotations

import argparse
import inspect

from climetrics.plans import climate, ingest, projections, refresh, series, snapshots, trends
from climetrics.session import build_session
from climetrics.sources import boundaries, catalog, geography
from climetrics.streaming import aggregates, ingest as stream_ingest

MODULES = [catalog, geography, boundaries, ingest, series, projections, snapshots, refresh, trends, climate, stream_ingest,
           aggregates]


def jobs() -> dict:
    """Public functions of the job modules whose first two parameters are (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="climetrics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            print(f"{name:32s} {(table[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    spark = build_session(args.master)
    table[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
