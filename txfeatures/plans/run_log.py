"""The feature run log: which days were stored, which are missing or stale.

The log has one row per (run, partition day) with a status. A day counts as
stored only with a SUCCESS row; its last success is the latest ``finished_at``
among those. Every table here has at most one row per calendar day, so joins
against it stay small whatever the size of the transaction input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.time import as_date, day_start, ntz_literal
from txfeatures.operators.filters import date_spine
from txfeatures.plans.arrivals import arrivals_by_row

SUCCESS = "SUCCESS"


def last_successes(runs: DataFrame) -> DataFrame:
    """Per stored day (a day with a SUCCESS row): ``date`` and ``last_success``.

    ``last_success`` is the latest SUCCESS finish time; it is null when no
    successful run of the day recorded a finish time. Such a day is still
    stored, and no row counts as loaded after its last success.
    """
    return (runs.where(F.col("status") == SUCCESS)
            .groupBy(F.col("partition_date").alias("date"))
            .agg(F.max("finished_at").alias("last_success")))


def stale_days(tx: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored days that have rows loaded after the day's last success.

    Columns: ``date, last_success, late_rows, first_late_load``. Days without
    any success are missing, not stale, and do not appear.
    """
    dated = tx.where(F.col("date").isNotNull()).select("date", "loaded_at")
    late = (dated.join(last_successes(runs), "date")
            .where(F.col("loaded_at") > F.col("last_success")))
    return (late.groupBy("date", "last_success")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.min("loaded_at").alias("first_late_load"))
            .select("date", "last_success", "late_rows", "first_late_load"))


def missing_partitions(runs: DataFrame, first_day, last_day) -> DataFrame:
    """Days of the schedule in ``[first_day, last_day]`` without a successful run.

    ``attempts`` counts the day's other runs; ``last_status`` is the status of
    the latest-started of them (ties to the larger run id), null if none.
    """
    spine = date_spine(runs.sparkSession, first_day, last_day)
    succeeded = runs.where(F.col("status") == SUCCESS).select(F.col("partition_date").alias("date"))
    others = (runs.where(F.col("status") != SUCCESS)
              .groupBy(F.col("partition_date").alias("date"))
              .agg(F.count(F.lit(1)).alias("attempts"),
                   F.max_by("status", F.struct("started_at", "run_id")).alias("last_status")))
    missing = spine.join(succeeded, "date", "left_anti")
    return (missing.join(others, "date", "left")
            .select("date", F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
                    "last_status"))


def latest_partition_state(runs: DataFrame) -> DataFrame:
    """Per feature day: its latest run and status, its last success, and its number of runs.

    The last success is the SUCCESS row with the latest finish time (ties to
    the larger run id); a success without a finish time ranks below any with one.
    """
    latest = F.max_by(F.struct("run_id", "status"), F.struct("started_at", "run_id"))
    success = F.max_by(F.when(F.col("status") == SUCCESS, F.struct("run_id", "finished_at")),
                       F.when(F.col("status") == SUCCESS, F.struct("finished_at", "run_id")))
    agg = (runs.groupBy("partition_date")
           .agg(latest.alias("_l"), success.alias("_s"), F.count(F.lit(1)).alias("runs")))
    return agg.select("partition_date",
                      F.col("_l.run_id").alias("latest_run_id"), F.col("_l.status").alias("latest_status"),
                      F.col("_s.run_id").alias("last_success_run_id"),
                      F.col("_s.finished_at").alias("last_success_at"), "runs")


def due_days(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """Days that have rows and no successful run (``missing``), or rows that arrived after the last one (``stale``).

    ``arrivals`` has one row per day: ``date``, its number of ``rows`` and ``last_load``, when the last of them arrived.
    """
    stored = last_successes(runs).withColumn("_stored", F.lit(True))
    reason = (F.when(F.col("_stored").isNull(), F.lit("missing"))
              .when(F.col("last_load") > F.col("last_success"), F.lit("stale")))
    return (arrivals.join(stored, "date", "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("date", "reason", "rows"))


def refresh_plan(tx: DataFrame, runs: DataFrame, as_of) -> DataFrame:
    """Days before ``as_of`` that a refresh must recompute, with the reason and the number of rows (see ``due_days``)."""
    return due_days(arrivals_by_row(tx.where(F.col("event_time") < day_start(as_date(as_of)))), runs)


def success_rows(days: DataFrame, run_id: int, run_kind: str, started_at: dt.datetime,
                 finished_at: dt.datetime) -> DataFrame:
    """Run-log rows recording a successful run for each day in ``days``."""
    return days.select(
        F.lit(run_id).cast("long").alias("run_id"), F.col("date").alias("partition_date"),
        F.lit(SUCCESS).alias("status"), F.lit(run_kind).alias("run_kind"),
        ntz_literal(started_at).alias("started_at"), ntz_literal(finished_at).alias("finished_at"))
