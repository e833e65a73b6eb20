"""Run modes that store daily features: one day, a range, by client bucket, incremental.

Each mode computes ``client_daily_features`` and writes the days it carries
into a date-partitioned table with dynamic partition overwrite. A rerun
replaces exactly those days and leaves all others alone. A stopped run
commits nothing, so running it again completes the table with no day
missing or doubled. Each mode returns the stored rows, read back from the
table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.keys import client_bucket
from txfeatures.functions.time import as_date, day_start
from txfeatures.operators.checks import require_columns
from txfeatures.operators.filters import filter_date_range
from txfeatures.operators.history import tie_columns
from txfeatures.plans.arrivals import arrivals_by_file, note_new_files
from txfeatures.plans.daily_features import client_daily_features
from txfeatures.plans.run_log import due_days, refresh_plan, success_rows
from txfeatures.schema import RUN_LOG, daily_features_schema
from txfeatures.session import work_dir
from txfeatures.sinks.tables import write_daily_partitions
from txfeatures.sources.files import SOURCE_FILE
from txfeatures.sources.parquet import read_feature_days, read_feature_table


def days_with_rows(tx: DataFrame, first_day, last_day) -> list[dt.date]:
    """The days of a range that have rows, and so features; reads event times of the range only."""
    return sorted(d for (d,) in filter_date_range(tx, first_day, last_day).select("date").distinct().collect())


def store_days(features: DataFrame, table: str, days: Sequence[dt.date]) -> DataFrame:
    """Write computed feature rows by day and return the stored rows of exactly those days.

    ``days`` are the days that ``features`` has rows for. A stopped write leaves the table as it was; days without rows
    are neither written nor returned.
    """
    write_daily_partitions(features, table)
    return read_feature_days(features.sparkSession, table, days, features.schema)


def backfill_run(tx: DataFrame, table: str, first_day, last_day) -> DataFrame:
    """Compute ``[first_day, last_day]`` in one run and store it by day; return what was stored."""
    require_columns(tx)
    first, last = as_date(first_day), as_date(last_day)
    return store_days(client_daily_features(tx, first, last), table, days_with_rows(tx, first, last))


def daily_run(tx: DataFrame, table: str, day) -> DataFrame:
    """Compute one day (windows still see all history) and store it as that day's partition.

    A day without rows returns no rows, writes nothing and leaves the stored day as it was.
    """
    return backfill_run(tx, table, day, day)


def union_buckets(parts: Iterable[DataFrame]) -> DataFrame:
    """Concatenate per-bucket results (UNION ALL). Disjoint buckets make it equal the one-pass result."""
    return reduce(DataFrame.unionByName, list(parts))


BUCKET_INPUT_COLUMNS = ["client_id", "event_time", "amount", "event_type", "date"]


def bucketed_features(tx: DataFrame, first_day, last_day, n_buckets: int = 10, *,
                      tie_break: Sequence[str] | None = None) -> DataFrame:
    """``client_daily_features`` computed separately in each client bucket, then concatenated.

    Each bucket holds whole client histories, so the windows inside a bucket
    see everything they would see in one pass. A hash-bucket filter cannot
    skip any Parquet data, so the needed columns are first written once as a
    table partitioned by bucket (below the checkpoint folder). Each bucket
    then reads only its own partition, and the input is read once, not once
    per bucket.
    """
    spark = tx.sparkSession
    cols = list(dict.fromkeys([*BUCKET_INPUT_COLUMNS, *tie_columns(tx, tie_break)]))
    staged_path = work_dir(spark, "client_buckets")
    (tx.select(*cols).withColumn("bucket", client_bucket(F.col("client_id"), n_buckets))
     .write.mode("overwrite").partitionBy("bucket").parquet(staged_path))
    staged = spark.read.parquet(staged_path)
    parts = [client_daily_features(staged.where(F.col("bucket") == b).drop("bucket"), first_day, last_day,
                                   tie_break=tie_break)
             for b in range(n_buckets)]
    return union_buckets(parts)


def bucketed_backfill(tx: DataFrame, table: str, first_day, last_day, n_buckets: int = 10) -> DataFrame:
    """Backfill bucket by bucket and store all buckets in one combined write.

    Writing buckets one at a time would make each write replace the previous
    bucket's days, so the buckets are unioned first.
    """
    require_columns(tx)
    first, last = as_date(first_day), as_date(last_day)
    return store_days(bucketed_features(tx, first, last, n_buckets), table, days_with_rows(tx, first, last))


def incremental_refresh(tx: DataFrame, runs: DataFrame | None, table: str, run_log: str, as_of, *,
                        run_id: int | None = None, listed_at: dt.datetime | None = None,
                        file_log: str | None = None) -> DataFrame:
    """Bring the feature table up to date and record the written days as successful runs.

    Target days are finished days before ``as_of`` that have rows and are missing or stale (see
    ``run_log.due_days``). Their features are computed with windows over the whole history, written into ``table``
    (replacing only those days), and recorded in the run-log table at ``run_log`` as SUCCESS rows. The runs known
    before are those of ``runs``, if given, and of ``run_log`` together, so a second call right after finds no
    targets and writes nothing. A success covers the rows loaded until ``listed_at``, the time (UTC) when the files of
    ``tx`` were listed; by default that is the start of the call. Rows that arrive during the run are left to the
    next one. Returns the feature rows of the target days.

    A source without ``loaded_at`` must carry the files of its rows (``load_transactions(..., files=True)``). The files
    seen are then noted in ``file_log`` (by default beside the run log), and rows of a file not noted yet are new. They
    are noted first: a run that stops after that still finds their days stale or missing.
    """
    require_columns(tx)
    spark = tx.sparkSession
    listed = listed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    names = [f.name for f in RUN_LOG.fields]
    known = read_feature_table(spark, run_log, RUN_LOG)
    if runs is not None:
        known = known.unionByName(runs.select(*names))
    if "loaded_at" in tx.columns:
        due = refresh_plan(tx, known, as_of)
    else:
        require_columns(tx, [SOURCE_FILE])
        file_log = file_log or f"{run_log.rstrip('/')}_files"
        note_new_files(tx, file_log, listed)
        due = due_days(arrivals_by_file(tx.where(F.col("event_time") < day_start(as_date(as_of))), file_log), known)
    # At most one row per calendar day, so the target list is small; fixing it
    # now keeps the later steps from re-deriving it from the updated run log.
    days = sorted(r["date"] for r in due.select("date").collect())
    if not days:
        return spark.createDataFrame([], daily_features_schema(tx))
    written = store_days(client_daily_features(tx, days[0], days[-1], days=days), table, days)
    targets = spark.createDataFrame([(d,) for d in days], "date date")
    rid = run_id if run_id is not None else int(listed.timestamp() * 1000)
    log_rows = success_rows(targets, rid, "backfill", listed, listed)
    log_rows.select(*names).write.mode("append").parquet(run_log)
    return written
