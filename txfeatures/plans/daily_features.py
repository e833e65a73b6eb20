"""Daily client features: one row per client and active day.

``client_daily_features`` is the main job. For every row of a client's whole
history it computes

* ``r30``: the mean amount of the row and up to 29 earlier rows (a row count,
  not calendar days), and
* ``tm``: the client's mean amount for the row's exact event type over the
  whole history, later days included,

and only then keeps the requested days. Per client and day it reports the day's
mean amount, ``r30`` of the day's last row, and the mean of ``tm`` over the
day's rows. Because ``tm`` sees later days, a stored day can change when later
data arrives; ``point_in_time_daily_features`` is the variant without that
leak.

Plan shape: no window runs over a whole history. A day's trailing mean needs no
more than the last 30 rows of each day before it, so each client-day is cut to
those first (``latest_rows``), already before the shuffle. The event-type part is
one aggregation per client, type and day. What is left of a client is bounded by
the calendar, however many rows it has. Both halves are then dealt out by client,
so they meet in a last aggregation per client and day without another shuffle.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.functions.time import as_date, day_start
from txfeatures.operators.aggregates import client_event_type_means, join_null_safe, weighted_event_type_baseline
from txfeatures.operators.filters import filter_date_range
from txfeatures.operators.history import tie_columns
from txfeatures.schema import FEATURE_COLUMNS


def _until_end_of(tx: DataFrame, last_day) -> DataFrame:
    """Rows a trailing window needs for days up to ``last_day``: later rows never enter it."""
    end = day_start(as_date(last_day) + dt.timedelta(days=1))
    return tx.where(F.col("event_time").isNull() | (F.col("event_time") < end))


def _reported(first_day=None, last_day=None, days: Sequence[dt.date] | None = None) -> Column:
    """Whether a row's ``date`` is one of the days to report; all dated days without a range."""
    kept = F.col("date").isNotNull()
    if first_day is not None:
        kept = kept & (F.col("date") >= F.lit(as_date(first_day)))
    if last_day is not None:
        kept = kept & (F.col("date") <= F.lit(as_date(last_day)))
    return kept if days is None else kept & F.col("date").isin([as_date(d) for d in days])


def latest_rows(tx: DataFrame, rows: int, *, first_day=None, tie_break: Sequence[str] | None = None,
                keys: Sequence[str] = ("client_id",), carry: Sequence[str] = ()) -> DataFrame:
    """The last ``rows`` rows of each client-day in history order, numbered backwards by ``_back`` from 1.

    Rows before ``first_day``, and those without a time, count as one day with a null ``date``. Spark applies the
    limit on each side of the shuffle, so a crowded day or a long past is cut where it is read. ``carry`` names
    ordering columns to keep.
    """
    day = F.col("date") if first_day is None else F.when(F.col("date") >= F.lit(as_date(first_day)), F.col("date"))
    ties = tie_columns(tx, tie_break)
    backwards = [F.col(c).desc_nulls_last() for c in ("event_time", *ties)]
    needed = list(dict.fromkeys([*keys, "date", "event_time", "amount", *ties]))
    return (tx.select(*needed).withColumn("date", day)
            .withColumn("_back", F.row_number().over(Window.partitionBy(*keys, "date").orderBy(*backwards)))
            .where(F.col("_back") <= rows).select(*dict.fromkeys([*keys, "date", "amount", "_back", *carry])))


def end_of_day_rolling_means(tx: DataFrame, *, first_day=None, last_day=None, window_rows: int = 30,
                             tie_break: Sequence[str] | None = None, drop_null_time: bool = False,
                             days: Sequence[dt.date] | None = None, keys: Sequence[str] = ("client_id",)) -> DataFrame:
    """Per client and day, the trailing mean after the day's last row: ``client_id, date, mean_amount_30d``.

    Without a range every dated day is reported; ``days`` picks single days. Rows with a null event time sort
    first and feed the trailing window (unless ``drop_null_time``) but make no output row. ``keys`` names the
    columns that tell histories apart.
    """
    if drop_null_time:
        tx = tx.where(F.col("event_time").isNotNull())
    if last_day is not None:
        tx = _until_end_of(tx, last_day)
    latest = latest_rows(tx, window_rows, first_day=first_day, tie_break=tie_break, keys=keys)
    # The numbers fix the order of exact copies for both windows.
    trailing = (Window.partitionBy(*keys).orderBy(F.col("date").asc_nulls_first(), F.col("_back").desc())
                .rowsBetween(-(window_rows - 1), 0))
    return (latest.withColumn("mean_amount_30d", F.avg("amount").over(trailing))
            .where((F.col("_back") == 1) & _reported(first_day, last_day, days))
            .select(*keys, "date", "mean_amount_30d"))


def type_day_sums(tx: DataFrame, keys: Sequence[str] = ("client_id",)) -> DataFrame:
    """Per client, exact event type and ``date``: sum and number of amounts (``_s``, ``_c``) and rows (``_n``)."""
    return (tx.groupBy(*keys, "event_type", "date")
            .agg(F.sum("amount").alias("_s"), F.count("amount").alias("_c"), F.count(F.lit(1)).alias("_n")))


def typed_days(tx: DataFrame, first_day=None, last_day=None, *, days: Sequence[dt.date] | None = None,
               keys: Sequence[str] = ("client_id",)) -> DataFrame:
    """``type_day_sums`` of the reported days, with the whole-history mean of the client and type as ``_tm``.

    Rows of all other days count as one day, since only their type matters. The sums are then dealt out by client,
    once for all later steps; the calendar bounds what one client has of them.
    """
    dated = tx.withColumn("date", F.when(_reported(first_day, last_day, days), F.col("date")))
    typed = type_day_sums(dated, keys).repartition(*keys)
    whole = Window.partitionBy(*keys, "event_type")
    total = F.sum("_c").over(whole)
    return (typed.withColumn("_tm", F.when(total > 0, F.sum("_s").over(whole) / total))
            .where(F.col("date").isNotNull()))


def side_by_side(trailing: DataFrame, typed: DataFrame, keys: Sequence[str] = ("client_id",)) -> DataFrame:
    """The daily features from their two halves; either may lack a day, and clients may be null.

    ``trailing`` has ``mean_amount_30d`` per client and day. ``typed`` has one row per client, event type and day:
    sum ``_s`` and number ``_c`` of amounts, rows ``_n`` and the type's mean ``_tm``. One aggregation takes both, since
    each one holds a table of a task's client-days in memory.
    """
    amounts, weight = F.sum("_c"), F.when(F.col("_tm").isNotNull(), F.col("_n"))
    return (trailing.unionByName(typed.select(*keys, "date", "_s", "_c", "_n", "_tm"), allowMissingColumns=True)
            .groupBy(*keys, "date")
            .agg(F.when(amounts > 0, F.sum("_s") / amounts).alias("daily_mean_amount"),
                 F.max("mean_amount_30d").alias("mean_amount_30d"),
                 (F.sum(F.col("_n") * F.col("_tm")) / F.sum(weight)).alias("mean_amount_by_event")))


def client_daily_features(tx: DataFrame, first_day=None, last_day=None, *, window_rows: int = 30,
                          tie_break: Sequence[str] | None = None, days: Sequence[dt.date] | None = None,
                          keys: Sequence[str] = ("client_id",)) -> DataFrame:
    """Three mean-amount features per client and active day in ``[first_day, last_day]``.

    ``tx`` is a prepared transaction table (``prepare_transactions``). Columns:
    ``client_id, date, daily_mean_amount, mean_amount_30d, mean_amount_by_event``.
    A reversed range gives no rows, and no range means all dated days; ``days`` picks single days of it. Null
    clients and null or oddly spelled event types are ordinary groups. ``keys`` names the columns that tell
    histories apart.
    """
    trailing = end_of_day_rolling_means(tx, first_day=first_day, last_day=last_day, window_rows=window_rows,
                                        tie_break=tie_break, days=days, keys=keys)
    return side_by_side(trailing, typed_days(tx, first_day, last_day, days=days, keys=keys), keys)


def daily_event_type_baseline(tx: DataFrame) -> DataFrame:
    """Per client and dated day, the mean over its rows of their whole-history type mean."""
    dated = tx.where(F.col("date").isNotNull())
    return weighted_event_type_baseline(dated, client_event_type_means(tx))


def rolling_mean_days(tx: DataFrame, *, first_day=None, last_day=None, days: int = 30,
                      out: str = "mean_amount_30d_calendar") -> DataFrame:
    """Per client and active day, the mean amount over the ``days`` calendar days ending that day.

    Rows are first reduced to one sum and count per client and day, so the
    range window runs over at most one row per client and calendar day. With
    a range, only days from ``first_day - (days - 1)`` to ``last_day`` are
    read.
    """
    rows = tx.where(F.col("event_time").isNotNull())
    if first_day is not None:
        lookback = as_date(first_day) - dt.timedelta(days=days - 1)
        rows = filter_date_range(rows, lookback, last_day)
    daily = (rows.groupBy("client_id", "date")
             .agg(F.sum("amount").alias("_s"), F.count("amount").alias("_c")))
    w = (Window.partitionBy("client_id").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    total_c = F.sum("_c").over(w)
    out_df = daily.withColumn(out, F.when(total_c > 0, F.sum("_s").over(w) / total_c)).drop("_s", "_c")
    if first_day is not None:
        first, last = as_date(first_day), as_date(last_day)
        out_df = out_df.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last)))
    return out_df


def calendar_daily_features(tx: DataFrame, first_day, last_day, *, days: int = 30) -> DataFrame:
    """The daily features with the 30-day mean over calendar days instead of rows.

    Rows with a null event time take no part. Columns: ``client_id, date,
    daily_mean_amount, mean_amount_30d_calendar, mean_amount_by_event``.
    """
    dated = tx.where(F.col("event_time").isNotNull())
    in_range = filter_date_range(dated, first_day, last_day)
    daily = in_range.groupBy("client_id", "date").agg(F.avg("amount").alias("daily_mean_amount"))
    cal = rolling_mean_days(dated, first_day=first_day, last_day=last_day, days=days)
    by_event = weighted_event_type_baseline(in_range, client_event_type_means(dated))
    out = join_null_safe(daily, cal, ["client_id", "date"], "left")
    out = join_null_safe(out, by_event, ["client_id", "date"], "left")
    return out.select("client_id", "date", "daily_mean_amount", "mean_amount_30d_calendar",
                      "mean_amount_by_event")


def point_in_time_daily_features(tx: DataFrame, first_day, last_day, *, window_rows: int = 30,
                                 tie_break: Sequence[str] | None = None) -> DataFrame:
    """Daily features that use only rows up to the end of each day; ``first_day=None`` starts with the data.

    Adding rows dated after ``last_day`` changes no output row. The event-type
    mean of a day is the running mean of the client's rows of that type dated
    on or before the day: a cumulative window over one row per client, type
    and day. Rows with a null event time take no part.
    """
    dated = _until_end_of(tx.where(F.col("event_time").isNotNull()), last_day)
    trailing = end_of_day_rolling_means(dated, first_day=first_day, last_day=last_day,
                                        window_rows=window_rows, tie_break=tie_break)
    upto = (Window.partitionBy("client_id", "event_type").orderBy("date")
            .rowsBetween(Window.unboundedPreceding, 0))
    amounts = F.sum("_c").over(upto)
    running = (type_day_sums(dated).repartition("client_id").withColumn("_tm", F.when(amounts > 0, F.sum("_s").over(upto) / amounts))
               .where(_reported(first_day, last_day)))
    return side_by_side(trailing, running)
