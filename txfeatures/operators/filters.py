"""Row filters by day, date range and client bucket, and the calendar spine.

Day filters are written on the raw ``event_time`` as a half-open timestamp
range, so Spark pushes them into the Parquet scan and skips row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.functions.keys import client_bucket
from txfeatures.functions.time import as_date, day_start


def filter_date_range(tx: DataFrame, first_day, last_day, time: str = "event_time") -> DataFrame:
    """Rows whose event time falls on a day in ``[first_day, last_day]``; both ends included.

    A reversed range keeps nothing, and rows with a null time are never kept.
    """
    first, last = as_date(first_day), as_date(last_day)
    end = day_start(last + dt.timedelta(days=1))
    return tx.where((F.col(time) >= day_start(first)) & (F.col(time) < end))


def filter_day(tx: DataFrame, day, time: str = "event_time") -> DataFrame:
    """Rows of one calendar day: midnight included, the next midnight excluded."""
    return filter_date_range(tx, day, day, time)


def with_client_bucket(tx: DataFrame, n_buckets: int = 10, out: str = "bucket") -> DataFrame:
    """Add each row's client bucket in ``0..n_buckets-1``; a client's rows share one."""
    return tx.withColumn(out, client_bucket(F.col("client_id"), n_buckets))


def filter_client_bucket(tx: DataFrame, bucket: int, n_buckets: int = 10) -> DataFrame:
    """Rows of the clients in one bucket; buckets are disjoint and cover every row."""
    return tx.where(client_bucket(F.col("client_id"), n_buckets) == bucket)


def date_spine(spark: SparkSession, first_day, last_day, end_inclusive: bool = True) -> DataFrame:
    """One row per calendar day from ``first_day`` to ``last_day``.

    With ``end_inclusive=False`` the last day is left out, as the legacy
    daily job counts days. An empty or reversed range gives no rows, never a
    backwards sequence.
    """
    first, last = as_date(first_day), as_date(last_day)
    n = (last - first).days + (1 if end_inclusive else 0)
    return (spark.range(max(n, 0))
            .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")))
