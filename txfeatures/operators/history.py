"""Per-client history order: positions and trailing row-count windows.

A client's history is its rows ordered by event time (nulls first) and then by tie-break columns. Row-based features
(the trailing 30-transaction mean, positions, end-of-day values) all follow that order.

One plain window per client would put a client's whole history into one task. Instead, the rows are range-partitioned
by client and history order, so that a long history is cut wherever a range ends, even between rows of one instant.
The ranges are stored once with a running row number, which fixes every row's place for all later steps. Windows then
run per client and range. Only the first client of a range can have earlier rows elsewhere, so what has to be carried
over a cut (the number of earlier rows and their last values) is one row per range. That table is small at any input
size and is broadcast. Only rows equal in client, time and tie-breaks always stay together.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.session import work_dir

DEFAULT_KEY = "client_id"
DEFAULT_TIME = "event_time"
#: Orders rows of one instant; a source without record ids uses the second form.
RECORD_ID = ("tx_id",)
NO_RECORD_ID = ("amount", "event_type")

#: ``monotonically_increasing_id`` keeps the partition number above this bit and the row number below it.
_RANGE_BITS = 33


def tie_columns(df: DataFrame, tie_break: Sequence[str] | None = None) -> tuple[str, ...]:
    """The columns that order rows of one instant: those given, else ``tx_id``, else amount and event type."""
    if tie_break is not None:
        return tuple(tie_break)
    if set(RECORD_ID) <= set(df.columns):
        return RECORD_ID
    return tuple(c for c in NO_RECORD_ID if c in df.columns)


def history_order(time: str = DEFAULT_TIME, tie_break: Sequence[str] = RECORD_ID) -> list[Column]:
    """Sort expressions of the history order: time ascending nulls first, then tie-breaks."""
    return [F.col(time).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_break]


def store_in_order(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Store ``df`` in ranges of ``key`` and ``order``; ``_h_id`` numbers the rows in that order, ``_h_range`` the ranges."""
    spark = df.sparkSession
    by = [F.col(key).asc_nulls_first(), *order]
    path = work_dir(spark, "history")
    (df.repartitionByRange(*by).sortWithinPartitions(*by)
     .withColumn("_h_id", F.monotonically_increasing_id())
     .write.parquet(path))
    schema = df.withColumn("_h_id", F.lit(0).cast("long")).schema
    return spark.read.schema(schema).parquet(path).withColumn("_h_range", F.shiftright("_h_id", _RANGE_BITS))


def carried_over(placed: DataFrame, key: str, value: str | None, before: int) -> DataFrame:
    """What the first client of each range has in earlier ranges: one row per range at most.

    Columns: ``_c_range``, ``_c_key``, ``_c_rows`` (number of earlier rows) and ``_c_values`` (the last ``before``
    values among them, in history order; empty without ``value``).
    """
    # The greatest (key, -id) is the first row of the range's last client.
    ends = (placed.groupBy("_h_range")
            .agg(F.min(F.struct(key)).alias("first"), F.max(F.struct(key, (-F.col("_h_id")).alias("from"))).alias("last"),
                 F.max("_h_id").alias("last_id"))
            .select(F.col("_h_range").alias("range"), F.col("first")[key].alias("first_key"),
                    F.col("last")[key].alias("last_key"), (-F.col("last")["from"]).alias("from_id"), "last_id"))
    gives = ends.select(F.col("last_key").alias("_c_key"), F.col("range").alias("_c_range"), F.lit(1).alias("gives"),
                        (F.col("last_id") - F.col("from_id") + 1).alias("n"))
    wants = ends.select(F.col("first_key").alias("_c_key"), F.col("range").alias("_c_range"), F.lit(0).alias("gives"),
                        F.lit(0).cast("long").alias("n"))
    if value is None or before == 0:
        values = F.array().cast("array<double>")
        steps = gives.withColumn("values", values).unionByName(wants.withColumn("values", values))
    else:
        near = F.broadcast(ends.select("range", "from_id", "last_id"))
        tails = (placed.join(near, placed["_h_range"] == near["range"])
                 .where((F.col("_h_id") >= F.col("from_id")) & (F.col("_h_id") > F.col("last_id") - before))
                 .groupBy("range").agg(F.sort_array(F.collect_list(F.struct("_h_id", F.col(value).alias("v")))).alias("t"))
                 .select(F.col("range").alias("_c_range"), F.col("t")["v"].alias("values")))
        wants = wants.withColumn("values", F.slice(F.array(F.lit(None).cast(placed.schema[value].dataType)), 1, 0))
        steps = gives.join(tails, "_c_range").unionByName(wants)
    along = Window.partitionBy("_c_key").orderBy("_c_range", "gives")
    # Every second step at most is a range that gives at least one value.
    recent = F.flatten(F.collect_list("values").over(along.rowsBetween(-2 * max(before, 1), -1)))
    return (steps.withColumn("_c_rows", F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("recent", recent)
            .where((F.col("gives") == 0) & (F.col("_c_rows") > 0))
            .select("_c_range", "_c_key", "_c_rows", _last("recent", F.lit(before)).alias("_c_values")))


def _last(values: str, n: Column) -> Column:
    """The last ``n`` elements of an array, or all if it has fewer."""
    size = F.size(values)
    return F.slice(values, F.greatest(size - n, F.lit(0)) + 1, F.greatest(n, F.lit(0)))


def history_windows(df: DataFrame, *, key: str = DEFAULT_KEY, time: str = DEFAULT_TIME,
                    tie_break: Sequence[str] | None = None, value: str | None = None,
                    rows: int = 30, min_samples: int = 1, out: str = "mean_amount_30d",
                    seq: str = "seq") -> DataFrame:
    """Add each row's 1-based position ``seq`` in its key's history.

    With ``value`` set, also add ``out``: the mean of the non-null values among
    this row and up to ``rows - 1`` earlier rows of the key. A null value takes
    a position but adds nothing. The mean is null when fewer than
    ``min_samples`` values (at least one) are present.

    Rows with equal key, time and tie-breaks (exact copies) take adjacent
    positions. A null key is one client. The call stores the columns of ``df``
    below the checkpoint folder, so pass only those that are needed.
    """
    if rows < 1:
        raise ValueError("rows must be at least 1")
    placed = store_in_order(df, key, history_order(time, tie_columns(df, tie_break)))
    carried = F.broadcast(carried_over(placed, key, value, rows - 1))
    w = Window.partitionBy(key, "_h_range").orderBy("_h_id")
    res = placed.withColumn("_h_rn", F.row_number().over(w))
    if value is not None:
        frame = w.rowsBetween(-(rows - 1), 0)
        res = res.withColumn("_h_sum", F.sum(value).over(frame)).withColumn("_h_cnt", F.count(value).over(frame))
    res = res.join(carried, (res["_h_range"] == carried["_c_range"]) & res[key].eqNullSafe(carried["_c_key"]), "left")
    res = res.withColumn(seq, F.col("_h_rn") + F.coalesce("_c_rows", F.lit(0).cast("long")))
    if value is not None:
        # The first rows after a cut also see the last values before it.
        earlier = F.filter(_last("_c_values", rows - F.col("_h_rn")), lambda v: v.isNotNull())
        cut = F.col("_c_rows").isNotNull() & (F.col("_h_rn") < rows)
        total = F.coalesce(F.col("_h_sum").cast("double"), F.lit(0.0)) + F.when(
            cut, F.aggregate(earlier, F.lit(0.0), lambda a, v: a + v)).otherwise(0.0)
        count = F.col("_h_cnt") + F.when(cut, F.size(earlier)).otherwise(0)
        res = res.withColumn(out, F.when(count >= max(1, min_samples), total / count))
    return res.select(*df.columns, seq, *([out] if value is not None else []))


def with_history_position(df: DataFrame, *, key: str = DEFAULT_KEY, time: str = DEFAULT_TIME,
                          tie_break: Sequence[str] | None = None, seq: str = "seq") -> DataFrame:
    """Number each key's rows 1, 2, ... in history order (see ``history_windows``)."""
    return history_windows(df, key=key, time=time, tie_break=tie_break, seq=seq)


def with_trailing_mean(df: DataFrame, *, value: str = "amount", rows: int = 30, min_samples: int = 1,
                       out: str = "mean_amount_30d", key: str = DEFAULT_KEY, time: str = DEFAULT_TIME,
                       tie_break: Sequence[str] | None = None, seq: str = "seq") -> DataFrame:
    """Add ``seq`` and the trailing ``rows``-row mean of ``value`` (see ``history_windows``)."""
    return history_windows(df, key=key, time=time, tie_break=tie_break, value=value, rows=rows,
                           min_samples=min_samples, out=out, seq=seq)
