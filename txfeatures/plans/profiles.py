"""Legacy client profiles with list columns.

These keep the older output shape: one row per client (or client and day)
with a list holding one value per transaction. A list is one cell, so a
client's list must fit in one task and one row. Use the row-level features in
``plans.row_features`` for clients with very long histories; they carry the
same values, one row each.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txfeatures.functions.time import as_date
from txfeatures.operators.aggregates import client_event_type_means, client_lifetime_mean, join_null_safe
from txfeatures.operators.checks import empty_days
from txfeatures.operators.filters import filter_date_range
from txfeatures.operators.history import tie_columns, with_trailing_mean
from txfeatures.schema import DAY_PROFILE
from txfeatures.sinks.tables import write_daily_partitions
from txfeatures.sources.parquet import read_feature_days, read_feature_table

LOG = logging.getLogger(__name__)


def ordered_list(value: str, *order: Column) -> Column:
    """Aggregate: the values of ``value`` as a list sorted by the ``order`` expressions.

    Values are collected inside structs, so null values keep their place
    (``collect_list`` alone would drop them).
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(value).alias("_v")]
    return F.transform(F.array_sort(F.collect_list(F.struct(*fields))), lambda x: x["_v"])


def _history_sort_keys(tie_break: Sequence[str], time: str = "event_time") -> list[Column]:
    return [F.col(time).isNotNull(), F.col(time), *[F.col(c) for c in tie_break]]


def day_profiles(tx_days: DataFrame, tie_break: Sequence[str] | None = None) -> DataFrame:
    """Per client and day over the given rows: the mean amount and the list of
    same-day event-type means, one element per row in time order."""
    keys = ["client_id", "date"]
    means = tx_days.groupBy(*keys, "event_type").agg(F.avg("amount").alias("_m"))
    ties = tie_columns(tx_days, tie_break)
    cols = list(dict.fromkeys([*keys, "event_type", "event_time", "amount", *ties]))
    rows = join_null_safe(tx_days.select(*cols), means, [*keys, "event_type"], "left")
    return (rows.groupBy(*keys)
            .agg(F.avg("amount").alias("mean_amount"),
                 ordered_list("_m", *_history_sort_keys(ties)).alias("mean_amount_by_event"))
            .select(*[f.name for f in DAY_PROFILE.fields]))


def client_day_profile(tx: DataFrame, day) -> DataFrame:
    """One day's profile per client; other days play no part."""
    return day_profiles(filter_date_range(tx, day, day))


def client_day_profile_range(tx: DataFrame, start_day, end_day, *, include_end: bool = False) -> DataFrame:
    """Day profiles for every day from ``start_day`` up to ``end_day``.

    The end is excluded by default, as the legacy job counts days, so
    ``start_day >= end_day`` gives nothing. Days without rows give no rows.
    All days are computed in one pass grouped by client and day, not in a loop.
    """
    start, end = as_date(start_day), as_date(end_day)
    last = end if include_end else end - dt.timedelta(days=1)
    return day_profiles(filter_date_range(tx, start, last))


def store_day_profiles(tx: DataFrame, table: str, start_day, end_day, *,
                       include_end: bool = False) -> tuple[DataFrame, list[dt.date]]:
    """Store the day profiles of a range, one folder per non-empty day, and read them back.

    A rerun replaces only the days it carries. Returns the stored profiles of
    the range and the requested days that had no rows, which are also logged.
    """
    start, end = as_date(start_day), as_date(end_day)
    last = end if include_end else end - dt.timedelta(days=1)
    write_daily_partitions(client_day_profile_range(tx, start, end, include_end=include_end), table)
    # One row at most per requested day, so the list is bounded by the range.
    missing = sorted(r["date"] for r in empty_days(tx, start, last).collect())
    if missing:
        LOG.warning("no transactions on %d requested day(s): %s", len(missing),
                    ", ".join(str(d) for d in missing))
    requested = [start + dt.timedelta(days=i) for i in range(max((last - start).days + 1, 0))]
    written = sorted(set(requested) - set(missing))
    return read_feature_days(tx.sparkSession, table, written, DAY_PROFILE), missing


def union_days(spark: SparkSession, parts: Iterable[DataFrame]) -> DataFrame:
    """Concatenate separately computed day profiles; no parts gives an empty table."""
    parts = list(parts)
    if not parts:
        return spark.createDataFrame([], DAY_PROFILE)
    return reduce(DataFrame.unionByName, parts)


def client_history_profile(tx: DataFrame, *, window_rows: int = 30,
                           tie_break: Sequence[str] | None = None) -> DataFrame:
    """Per client: the lifetime mean amount (kept name ``mean_amount_daily``) and the
    list of trailing ``window_rows``-row means, one per row in history order."""
    cols = list(dict.fromkeys(["client_id", "event_time", "amount", *tie_columns(tx, tie_break)]))
    rolled = with_trailing_mean(tx.select(*cols), rows=window_rows, tie_break=tie_break)
    return (rolled.groupBy("client_id")
            .agg(F.avg("amount").alias("mean_amount_daily"),
                 ordered_list("mean_amount_30d", F.col("seq")).alias("mean_amount_30d")))


def rolling_mean_list(tx: DataFrame, *, window_rows: int = 30,
                      tie_break: Sequence[str] | None = None) -> DataFrame:
    """Per client, the list of trailing-mean values in history order (column ``r30``)."""
    prof = client_history_profile(tx, window_rows=window_rows, tie_break=tie_break)
    return prof.select("client_id", F.col("mean_amount_30d").alias("r30"))


def event_type_mean_list(tx: DataFrame, tie_break: Sequence[str] | None = None) -> DataFrame:
    """Per client, the whole-history mean of each row's event type, listed in history order."""
    ties = tie_columns(tx, tie_break)
    cols = list(dict.fromkeys(["client_id", "event_type", "event_time", *ties]))
    rows = join_null_safe(tx.select(*cols), client_event_type_means(tx, "_m"),
                          ["client_id", "event_type"], "left")
    return rows.groupBy("client_id").agg(
        ordered_list("_m", *_history_sort_keys(ties)).alias("means"))


def order_by_date(profiles: DataFrame) -> DataFrame:
    """Day profiles sorted by date, then client with the null client first."""
    return (profiles.orderBy(F.col("date").asc(), F.col("client_id").asc_nulls_first())
            .select("date", "client_id", "mean_amount", "mean_amount_by_event"))


def day_lists(rolled: DataFrame) -> DataFrame:
    """Per client and dated day: the mean amount, and the lists of same-day type means and of trailing means.

    A client's day ends up in one row anyway, so its rows are brought together once and serve every step.
    """
    keys = ["client_id", "date"]
    dated = rolled.where(F.col("date").isNotNull()).repartition(*keys)
    typed = dated.withColumn("_m", F.avg("amount").over(Window.partitionBy(*keys, "event_type")))
    return (typed.groupBy(*keys)
            .agg(F.avg("amount").alias("mean_amount"), ordered_list("_m", F.col("seq")).alias("mean_amount_by_event"),
                 ordered_list("mean_amount_30d", F.col("seq")).alias("mean_amount_30d")))


def dated_client_profiles(tx: DataFrame, *, window_rows: int = 30) -> DataFrame:
    """Both profiles for a source that has only ``client_id, amount, event_type, date``, split by day.

    One row per client and day: the client's lifetime mean, the day's mean, and two lists with one element per row of
    the day, ordered by amount and event type. They hold the same-day mean of the row's event type and the trailing
    ``window_rows``-row mean, which also sees earlier days. Rows without a date come first in the history and have no
    row of their own.
    """
    rows = tx.select("client_id", "date", "amount", "event_type")
    rolled = with_trailing_mean(rows, time="date", rows=window_rows, tie_break=("amount", "event_type"))
    return (join_null_safe(day_lists(rolled), client_lifetime_mean(rows), ["client_id"], "left")
            .select("client_id", "date", "mean_amount_daily", "mean_amount", "mean_amount_by_event", "mean_amount_30d"))


def store_dated_profiles(tx: DataFrame, table: str) -> DataFrame:
    """Store ``dated_client_profiles`` with one folder per day and read the table back."""
    profiles = dated_client_profiles(tx)
    write_daily_partitions(profiles, table)
    return read_feature_table(tx.sparkSession, table, profiles.schema)
