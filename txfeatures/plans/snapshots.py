"""Daily runs that do not read the whole history: monthly snapshots of what the features need from it.

A snapshot of month ``M`` holds two small tables about the rows loaded before ``M``:

* ``tails``: each client's last 30 rows with an event time before ``M``, for the trailing mean;
* ``type_sums``: sum and number of amounts per client and event type, for the whole-history type means.

A run for a day of that month or later adds only the rows loaded or dated since. Late rows are among them, so results equal
those over all history. A snapshot is built from the one before and the rows since, and building it again gives the
same, so a stopped build is simply repeated.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.functions.time import as_date, day_start, event_date
from txfeatures.operators.aggregates import join_null_safe
from txfeatures.operators.checks import require_columns
from txfeatures.operators.filters import filter_date_range
from txfeatures.operators.history import tie_columns
from txfeatures.plans.daily_features import end_of_day_rolling_means, latest_rows, side_by_side, type_day_sums
from txfeatures.plans.runs import days_with_rows, store_days

TAILS, TYPE_SUMS = "tails", "type_sums"


def _folder(path: str, part: str, month: dt.date) -> str:
    return f"{path.rstrip('/')}/{part}/before={month.isoformat()}"


def snapshot_months(spark: SparkSession, path: str) -> list[dt.date]:
    """The months whose snapshots are complete, in order (their type sums are written last)."""
    try:
        months = spark.read.parquet(f"{path.rstrip('/')}/{TYPE_SUMS}").select(F.col("before").cast("date")).distinct().collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return []
    return sorted(m for (m,) in months)


def _loaded_since(month: dt.date | None) -> Column:
    """Rows that a snapshot of ``month`` lacks by their load time; without one, all. A null load time is never in one."""
    return F.lit(True) if month is None else F.col("loaded_at").isNull() | (F.col("loaded_at") >= day_start(month))


def rows_for_trailing(tx: DataFrame, path: str, month: dt.date | None, ties: Sequence[str]) -> DataFrame:
    """What trailing means need for days from ``month`` on: the stored tails, and rows loaded or dated since."""
    columns = list(dict.fromkeys(["client_id", "event_time", "amount", "date", *ties]))
    if month is None:
        return tx.select(*columns)
    recent = tx.where(_loaded_since(month) | (F.col("event_time") >= day_start(month))).select(*columns)
    tails = tx.sparkSession.read.parquet(_folder(path, TAILS, month))
    return recent.unionByName(tails.withColumn("date", event_date(F.col("event_time"))))


def type_totals(tx: DataFrame, path: str, month: dt.date | None) -> DataFrame:
    """Sum and number of amounts per client and event type over all rows: the stored sums and the rows loaded since."""
    keys = ["client_id", "event_type"]
    recent = (tx.where(_loaded_since(month)).groupBy(*keys)
              .agg(F.sum("amount").alias("total"), F.count("amount").alias("amounts")))
    if month is None:
        return recent
    both = recent.unionByName(tx.sparkSession.read.parquet(_folder(path, TYPE_SUMS, month)))
    return both.groupBy(*keys).agg(F.sum("total").alias("total"), F.sum("amounts").alias("amounts"))


def roll_snapshot(tx: DataFrame, path: str, month, window_rows: int = 30) -> dt.date:
    """Make sure that the snapshot of ``month`` (its first day) exists below ``path``; build it from the latest earlier one."""
    month = as_date(month).replace(day=1)
    done = snapshot_months(tx.sparkSession, path)
    if month in done:
        return month
    base = max([m for m in done if m < month], default=None)
    loaded = tx.where(F.col("loaded_at") < day_start(month))
    ties = tie_columns(tx)
    past = rows_for_trailing(loaded, path, base, ties).where(F.col("event_time").isNull() | (F.col("event_time") < day_start(month)))
    tails = latest_rows(past, window_rows, first_day=month, carry=("event_time", *ties))
    tails.drop("date", "_back").write.mode("overwrite").parquet(_folder(path, TAILS, month))
    type_totals(loaded, path, base).write.mode("overwrite").parquet(_folder(path, TYPE_SUMS, month))
    return month


def features_since_snapshot(tx: DataFrame, path: str, month: dt.date, first_day, last_day) -> DataFrame:
    """``client_daily_features`` of a range that starts in ``month`` or later, from its snapshot and the rows since."""
    if as_date(first_day) < month:
        raise ValueError(f"the snapshot of {month} cannot serve {first_day}")
    trailing = end_of_day_rolling_means(rows_for_trailing(tx, path, month, tie_columns(tx)), first_day=first_day,
                                        last_day=last_day, tie_break=tie_columns(tx))
    totals = type_totals(tx, path, month).select("client_id", "event_type", F.try_divide("total", "amounts").alias("_tm"))
    typed = join_null_safe(type_day_sums(filter_date_range(tx, first_day, last_day)), totals, ["client_id", "event_type"])
    return side_by_side(trailing, typed)


def daily_run_from_snapshot(tx: DataFrame, table: str, snapshots: str, day) -> DataFrame:
    """``runs.daily_run`` in time that depends on the current month: the same rows, stored and returned.

    The first run of a month also builds the month's snapshot below ``snapshots``. Needs the column ``loaded_at``.
    """
    require_columns(tx)
    require_columns(tx, ["loaded_at"])
    month = roll_snapshot(tx, snapshots, day)
    return store_days(features_since_snapshot(tx, snapshots, month, day, day), table, days_with_rows(tx, day, day))
