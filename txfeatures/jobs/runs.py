"""Configured jobs: stored feature runs and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txfeatures.jobs.common import raw_table, transactions
from txfeatures.jobs.features import client_daily_features_sql
from txfeatures.plans import run_log, runs, snapshots
from txfeatures.session import work_dir

DAILY_RUN_DAY, PREVIOUS_MONTH = "2024-05-15", "2024-04-01"
BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY = "2024-01-01", "2024-06-30"
SCHEDULE_FIRST_DAY, SCHEDULE_LAST_DAY = "2023-01-01", "2024-06-30"
AS_OF = "2024-07-01"
N_BUCKETS = 10


def daily_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute and store one day; returns the stored rows of that day."""
    table = work_dir(spark, "daily_features")
    return runs.daily_run(transactions(spark, base_dir), table, DAILY_RUN_DAY)


DAILY_RUN_SQL = client_daily_features_sql("trx", DAILY_RUN_DAY, DAILY_RUN_DAY)


def daily_run_from_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same day from a monthly snapshot, itself built from the one of the month before."""
    tx, path = transactions(spark, base_dir), work_dir(spark, "snapshots")
    snapshots.roll_snapshot(tx, path, PREVIOUS_MONTH)
    return snapshots.daily_run_from_snapshot(tx, work_dir(spark, "daily_features"), path, DAILY_RUN_DAY)


DAILY_RUN_FROM_SNAPSHOT_SQL = DAILY_RUN_SQL


def backfill_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute and store the first half of 2024 in one run."""
    table = work_dir(spark, "daily_features")
    return runs.backfill_run(transactions(spark, base_dir), table, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


BACKFILL_RUN_SQL = client_daily_features_sql("trx", BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


def bucketed_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same backfill computed over ten client buckets and stored in one write."""
    table = work_dir(spark, "daily_features")
    return runs.bucketed_backfill(transactions(spark, base_dir), table, BACKFILL_FIRST_DAY,
                                  BACKFILL_LAST_DAY, N_BUCKETS)


BUCKETED_BACKFILL_SQL = BACKFILL_RUN_SQL


def incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recompute the missing and stale days before 2024-07-01 and record them as successes."""
    runs_table = raw_table(spark, base_dir, "partition_runs")
    table = work_dir(spark, "daily_features")
    log = work_dir(spark, "run_log")
    return runs.incremental_refresh(transactions(spark, base_dir), runs_table, table, log, AS_OF)


_TARGET_DAYS_SQL = f"""
WITH tx AS (SELECT CAST(event_time AS DATE) AS date, loaded_at FROM trx
            WHERE event_time < TIMESTAMP '{AS_OF} 00:00:00'),
ok AS (SELECT partition_date AS date, max(finished_at) AS last_success
       FROM partition_runs WHERE status = 'SUCCESS' GROUP BY 1),
per_day AS (SELECT date, count(*) AS rows, max(loaded_at) AS last_load FROM tx GROUP BY date)
SELECT p.date,
       CASE WHEN ok.date IS NULL THEN 'missing' ELSE 'stale' END AS reason, p.rows
FROM per_day p LEFT JOIN ok ON p.date = ok.date
WHERE ok.date IS NULL OR p.last_load > ok.last_success
"""

REFRESH_PLAN_SQL = _TARGET_DAYS_SQL

INCREMENTAL_REFRESH_SQL = f"""
SELECT f.* FROM ({client_daily_features_sql("trx", "1900-01-01", "2999-12-31")}) f
WHERE f.date IN (SELECT date FROM ({_TARGET_DAYS_SQL}))
"""


def refresh_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days an incremental refresh as of 2024-07-01 would recompute, with the reason."""
    return run_log.refresh_plan(transactions(spark, base_dir), raw_table(spark, base_dir, "partition_runs"), AS_OF)


def stale_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored days with rows loaded after their last success."""
    return run_log.stale_days(transactions(spark, base_dir), raw_table(spark, base_dir, "partition_runs"))


STALE_DAYS_SQL = """
WITH ok AS (SELECT partition_date AS date, max(finished_at) AS last_success
            FROM partition_runs WHERE status = 'SUCCESS' GROUP BY 1)
SELECT ok.date, ok.last_success, count(*) AS late_rows, min(t.loaded_at) AS first_late_load
FROM trx t JOIN ok ON CAST(t.event_time AS DATE) = ok.date
WHERE t.loaded_at > ok.last_success
GROUP BY ok.date, ok.last_success
"""


def missing_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled days of 2023-01-01 to 2024-06-30 that never succeeded."""
    return run_log.missing_partitions(raw_table(spark, base_dir, "partition_runs"),
                                      SCHEDULE_FIRST_DAY, SCHEDULE_LAST_DAY)


MISSING_PARTITIONS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '{SCHEDULE_FIRST_DAY}',
              DATE '{SCHEDULE_LAST_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
other AS (SELECT partition_date AS date, count(*) AS attempts,
                 arg_max(status, (started_at, run_id)) AS last_status
          FROM partition_runs WHERE status <> 'SUCCESS' GROUP BY 1)
SELECT d.date, coalesce(o.attempts, 0) AS attempts, o.last_status
FROM days d LEFT JOIN other o ON d.date = o.date
WHERE d.date NOT IN (SELECT partition_date FROM partition_runs WHERE status = 'SUCCESS')
"""


def latest_partition_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest run and last success per feature day."""
    return run_log.latest_partition_state(raw_table(spark, base_dir, "partition_runs"))


LATEST_PARTITION_STATE_SQL = """
SELECT partition_date,
       arg_max(run_id, (started_at, run_id)) AS latest_run_id,
       arg_max(status, (started_at, run_id)) AS latest_status,
       arg_max(run_id, (coalesce(finished_at, TIMESTAMP '0001-01-01'), run_id))
           FILTER (WHERE status = 'SUCCESS') AS last_success_run_id,
       arg_max_null(finished_at, (coalesce(finished_at, TIMESTAMP '0001-01-01'), run_id))
           FILTER (WHERE status = 'SUCCESS') AS last_success_at,
       count(*) AS runs
FROM partition_runs GROUP BY partition_date
"""
