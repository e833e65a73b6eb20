"""Command line for the scheduled feature runs.

    spark-submit txfeatures/__main__.py daily --input s3://b/detail/trx --folds --table s3://b/features --day 2024-05-15
    python -m txfeatures backfill --input /data/trx.parquet --table /data/features --first 2024-01-01 --last 2024-06-30
    python -m txfeatures refresh  --input /data/trx.parquet --table /data/features --runs /data/partition_runs \\
                                  --log /data/run_log --as-of 2024-07-01

Each command prints the number of feature rows it stored. ``refresh`` tells new rows by their ``loaded_at`` or, where
the input has no such column, by the files that an earlier refresh had not seen.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import functions as F

from txfeatures.plans import runs
from txfeatures.session import build_session
from txfeatures.sources.parquet import load_transactions


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txfeatures", description="Daily client feature runs on Spark")
    parser.add_argument("--master", default=None, help="Spark master; by default the launcher decides")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily", "backfill", "refresh"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--input", required=True, help="Parquet file or folder of raw transactions")
        cmd.add_argument("--folds", action="store_true", help="read every Parquet file under <input>/fold=*")
        cmd.add_argument("--table", required=True, help="date-partitioned feature table to write")
        if name == "daily":
            cmd.add_argument("--day", required=True)
        if name == "backfill":
            cmd.add_argument("--first", required=True)
            cmd.add_argument("--last", required=True)
        if name == "refresh":
            cmd.add_argument("--runs", help="table of earlier runs kept elsewhere (Parquet)")
            cmd.add_argument("--log", required=True, help="run log folder the new successes are appended to")
            cmd.add_argument("--as-of", required=True, dest="as_of")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master, shuffle_partitions=None)
    listed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    tx = load_transactions(spark, args.input, folds=args.folds, files=args.command == "refresh")
    if args.command == "daily":
        stored = runs.daily_run(tx, args.table, args.day)
    elif args.command == "backfill":
        stored = runs.backfill_run(tx, args.table, args.first, args.last)
    else:
        known = spark.read.parquet(args.runs) if args.runs else None
        stored = runs.incremental_refresh(tx, known, args.table, args.log, args.as_of, listed_at=listed_at)
    print(stored.agg(F.count(F.lit(1))).first()[0])
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
