"""Grouped means per client, day and event type.

Every aggregate here is a ``groupBy`` with partial (map-side) aggregation, so a
hot client's rows are reduced before they are shuffled. Group means are
attached to other groups by joining aggregated tables, never by a window over
raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, *cols: str) -> Column:
    """Join condition that treats null keys as equal (a null client is one client)."""
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` with null-safe equality, keeping one copy of each key column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = part if cond is None else cond & part
    joined = left.join(r, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for c in cols:
            joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_r_{c}")))
    return joined.drop(*[f"_r_{c}" for c in cols])


def daily_mean_amount(tx: DataFrame) -> DataFrame:
    """Mean amount and row count per client and day; rows without a day are left out."""
    return (tx.where(F.col("date").isNotNull())
            .groupBy("client_id", "date")
            .agg(F.avg("amount").alias("daily_mean_amount"), F.count(F.lit(1)).alias("n_rows")))


def client_event_type_means(tx: DataFrame, out: str = "mean_amount_by_event") -> DataFrame:
    """All-history mean amount per (client, exact event type); null groups included."""
    return tx.groupBy("client_id", "event_type").agg(F.avg("amount").alias(out))


def weighted_event_type_baseline(day_rows: DataFrame, type_means: DataFrame,
                                 keys: tuple[str, ...] = ("client_id", "date"),
                                 mean_col: str = "mean_amount_by_event") -> DataFrame:
    """Mean, over each group's rows, of their event type's mean.

    ``day_rows`` are the rows to weigh; they are first reduced to counts per
    group and event type, so the join with ``type_means`` runs on aggregated
    tables. Types whose mean is null do not count.
    """
    counts = day_rows.groupBy(*keys, "event_type").agg(F.count(F.lit(1)).alias("_n"))
    tm_keys = [k for k in type_means.columns if k != mean_col]
    joined = join_null_safe(counts, type_means, tm_keys, "left")
    weight = F.when(F.col(mean_col).isNotNull(), F.col("_n"))
    return (joined.groupBy(*keys)
            .agg((F.sum(F.col("_n") * F.col(mean_col)) / F.sum(weight)).alias(mean_col)))


def client_mean_for_day(tx_day: DataFrame) -> DataFrame:
    """Mean amount per client over the given (already filtered) rows."""
    return tx_day.groupBy("client_id").agg(F.avg("amount").alias("mean_amount"))


def client_lifetime_mean(tx: DataFrame) -> DataFrame:
    """Mean amount per client over all rows, any event time (kept name: mean_amount_daily)."""
    return tx.groupBy("client_id").agg(F.avg("amount").alias("mean_amount_daily"))


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))
