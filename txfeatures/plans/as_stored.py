"""The feature table as its runs left it: each day from the rows that had been loaded by then.

Two time axes meet here. A row belongs to a day by its event time and is seen by a run by its load time. There are only
as many ways to be seen as there are runs, so load times are reduced to *arrivals*: how many runs started at or before
them. What a run saw is then every row with a smaller or equal arrival than its own number.

* Event-type means need sums per client, type and arrival, added up to the run of each day.
* Trailing means need no more than the last 30 rows of each client, day and arrival. That is bounded by the calendar,
  however many rows a client has, so one client's rows can be walked back from each day in one task.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.operators.aggregates import join_null_safe
from txfeatures.operators.history import tie_columns
from txfeatures.plans.run_log import SUCCESS

EPOCH = dt.date(1970, 1, 1)


def last_successful_runs(runs: DataFrame) -> DataFrame:
    """Per stored day, the run that stored it last: ``date, run_id, started_at``.

    That is the SUCCESS row with the latest finish; one without a finish time comes first, ties go to the larger id.
    """
    last = F.max_by(F.struct("run_id", "started_at"), F.struct("finished_at", "run_id"))
    return (runs.where(F.col("status") == SUCCESS).groupBy(F.col("partition_date").alias("date")).agg(last.alias("_run"))
            .select("date", "_run.run_id", "_run.started_at"))


def with_arrival(tx: DataFrame, starts: Sequence[dt.datetime]) -> DataFrame:
    """``tx`` with ``_arrival``, the number of ``starts`` (ascending) at or before ``loaded_at``; null if that is null.

    Each load date is looked up once, in a table with one row per calendar day of the runs.
    """
    first, last = starts[0].date(), starts[-1].date()
    calendar = [(first + dt.timedelta(days=i)) for i in range((last - first).days + 1)]
    counts = np.searchsorted(np.array(starts, "datetime64[us]"), np.array(calendar, "datetime64[us]"))
    rows = [(day, int(n), [s for s in starts[n:] if s.date() == day]) for day, n in zip(calendar, counts)]
    table = tx.sparkSession.createDataFrame(rows, "_load_date date, _before int, _starts array<timestamp_ntz>")
    own = F.col("_before") + F.size(F.filter("_starts", lambda s: s <= F.col("loaded_at")))
    outside = F.when(F.col("loaded_at") < F.lit(starts[0].isoformat(sep=" ")).cast("timestamp_ntz"), 0).otherwise(len(starts))
    known = F.when(F.col("_before").isNotNull(), own).otherwise(outside)
    return (tx.join(F.broadcast(table), F.col("loaded_at").cast("date") == F.col("_load_date"), "left")
            .withColumn("_arrival", F.when(F.col("loaded_at").isNotNull(), known)).drop("_load_date", "_before", "_starts"))


def walked_back(day_runs: dict[int, int], rows: int, order: Sequence[str]):
    """A function over one client's rows that gives the mean of the last ``rows`` seen amounts for each stored day."""
    def walk(table: pa.Table) -> pa.Table:
        in_order = pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order], null_placement="at_start")
        table = table.take(in_order)
        days = np.array([-1 << 30 if d is None else (d - EPOCH).days for d in table["date"].to_pylist()])
        arrivals = table["_arrival"].to_numpy()
        amounts, given = table["amount"].fill_null(0).to_numpy(), table["amount"].is_valid().to_numpy()
        out_days, means = [], []
        for day in np.unique(days):
            if (run := day_runs.get(int(day))) is None:
                continue
            start, end = np.searchsorted(days, [day, day + 1])
            if not (arrivals[start:end] <= run).any():
                continue
            reach = 2 * rows  # doubled until enough rows were seen by the run
            while True:
                low = max(0, end - reach)
                seen = low + np.flatnonzero(arrivals[low:end] <= run)[-rows:]
                if len(seen) == rows or low == 0:
                    break
                reach *= 2
            values = amounts[seen[given[seen]]]
            out_days.append(int(day))
            means.append(float(values.mean()) if len(values) else None)
        client = pa.chunked_array([table["client_id"].combine_chunks().take(pa.array([0] * len(means), pa.int64()))])
        return pa.table({"client_id": client, "date": pa.array(out_days, pa.int32()).cast(pa.date32()),
                         "mean_amount_30d": pa.array(means, pa.float64())})

    return walk


def features_as_stored(tx: DataFrame, runs: DataFrame, *, window_rows: int = 30,
                       tie_break: Sequence[str] | None = None) -> DataFrame:
    """The daily features of every stored day, computed from the rows loaded before its last successful run started.

    Columns: ``client_id, date, run_id`` and the three features of ``client_daily_features``. A client has a row on a day if
    that run saw one of its rows of the day. Rows without a load time were never seen. Without a successful run the
    result is empty.
    """
    stored = last_successful_runs(runs)
    known = sorted((r for r in stored.collect() if r.started_at is not None), key=lambda r: r.started_at)  # a row per day
    starts = sorted({r.started_at for r in known}) or [dt.datetime(1970, 1, 1)]
    number = {s: i for i, s in enumerate(starts)}
    plan = tx.sparkSession.createDataFrame([(r.date, r.run_id, number[r.started_at]) for r in known],
                                           "date date, run_id long, _run int")
    ties = tie_columns(tx, tie_break)
    needed = dict.fromkeys(["client_id", "event_type", "event_time", *ties, "date", "amount"])
    seen = with_arrival(tx.select(*needed, "loaded_at"), starts).where(F.col("_arrival") < len(starts)).drop("loaded_at")

    backwards = [F.col(c).desc_nulls_last() for c in ("event_time", *ties)]
    latest = (seen.withColumn("_back", F.row_number().over(Window.partitionBy("client_id", "date", "_arrival").orderBy(*backwards)))
              .where(F.col("_back") <= window_rows)
              .select(*dict.fromkeys(["client_id", "date", "_arrival", "amount", "event_time", *ties])))
    day_runs = {(r.date - EPOCH).days: number[r.started_at] for r in known}
    schema = latest.select("client_id", "date", F.col("amount").cast("double").alias("mean_amount_30d")).schema
    trailing = latest.groupBy("client_id").applyInArrow(walked_back(day_runs, window_rows, ("event_time", *ties)), schema)

    sums = (seen.groupBy("client_id", "event_type", "date", "_arrival")
            .agg(F.sum("amount").alias("_s"), F.count("amount").alias("_c"), F.count(F.lit(1)).alias("_n")))
    # What each type had on a day when its run started, and all the type had by then, later days included.
    of_day = (sums.join(F.broadcast(plan), "date").where(F.col("_arrival") <= F.col("_run"))
              .groupBy("client_id", "event_type", "date", "run_id", F.col("_run").alias("_arrival"))
              .agg(F.sum("_s").alias("_day_s"), F.sum("_c").alias("_day_c"), F.sum("_n").alias("_day_n")))
    by_arrival = sums.groupBy("client_id", "event_type", "_arrival").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
    upto = Window.partitionBy("client_id", "event_type").orderBy("_arrival").rangeBetween(Window.unboundedPreceding, 0)
    typed = (by_arrival.unionByName(of_day, allowMissingColumns=True)
             .withColumn("_tm", F.sum("_s").over(upto) / F.nullif(F.sum("_c").over(upto), F.lit(0)))
             .where(F.col("_day_n").isNotNull()))
    weight = F.when(F.col("_tm").isNotNull(), F.col("_day_n"))
    by_day = (typed.groupBy("client_id", "date", "run_id")
              .agg((F.sum("_day_s") / F.nullif(F.sum("_day_c"), F.lit(0))).alias("daily_mean_amount"),
                   (F.sum(F.col("_day_n") * F.col("_tm")) / F.sum(weight)).alias("mean_amount_by_event")))
    return (join_null_safe(by_day, trailing, ["client_id", "date"])
            .select("client_id", "date", "run_id", "daily_mean_amount", "mean_amount_30d", "mean_amount_by_event"))
