"""Monitoring reports over raw transactions and daily features.

Distinct counts are computed as separate grouped aggregations and joined on
their (small, aggregated) keys. That keeps each aggregation partial on the
map side, and avoids the row expansion Spark uses for several distinct
aggregates in one ``agg``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.functions.text import event_type_normal_form
from txfeatures.operators.aggregates import join_null_safe


def _distinct_count(df: DataFrame, keys: list[str], of: str, out: str) -> DataFrame:
    """Number of distinct non-null ``of`` values per ``keys`` group."""
    return (df.where(F.col(of).isNotNull()).select(*keys, of).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(out)))


def late_arrival_report(tx: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per event day: rows, rows loaded ``late_after_days`` or more days later, largest lag."""
    lag = F.datediff(F.col("loaded_at").cast("date"), F.col("date"))
    return (tx.where(F.col("date").isNotNull())
            .withColumn("_lag", lag)
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("_lag") >= late_after_days, True)).alias("late_rows"),
                 F.max("_lag").cast("int").alias("max_lag_days")))


def duplicate_deliveries(tx: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, with their number of copies."""
    return (tx.groupBy("tx_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("client_id").alias("client_id"),
                 F.min("loaded_at").alias("loaded_at"))
            .where(F.col("copies") >= 2))


def dedup_transactions(tx: DataFrame) -> DataFrame:
    """Each transaction id once. Redelivered copies are identical, so any copy will do.

    ``dropDuplicates`` is an aggregation with a partial step, so a tx id with
    very many copies is reduced on the map side before the shuffle.
    """
    return tx.dropDuplicates(["tx_id"])


def data_quality_report(tx: DataFrame) -> DataFrame:
    """Per fold: rows, nulls in the required columns, extra copies, negative amounts, clients."""
    base = (tx.groupBy("fold")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("client_id").isNull(), True)).alias("null_client"),
                 F.count(F.when(F.col("event_time").isNull(), True)).alias("null_time"),
                 F.count(F.when(F.col("amount").isNull(), True)).alias("null_amount"),
                 F.count(F.when(F.col("event_type").isNull(), True)).alias("null_type"),
                 F.count(F.when(F.col("amount") < 0, True)).alias("negative_amounts")))
    distinct_tx = _distinct_count(tx, ["fold"], "tx_id", "_tx")
    clients = _distinct_count(tx, ["fold"], "client_id", "clients")
    out = join_null_safe(base, distinct_tx, ["fold"], "left")
    out = join_null_safe(out, clients, ["fold"], "left")
    return out.select("fold", "rows", "null_client", "null_time", "null_amount", "null_type",
                      (F.col("rows") - F.coalesce(F.col("_tx"), F.lit(0))).alias("extra_copies"),
                      "negative_amounts", F.coalesce(F.col("clients"), F.lit(0)).alias("clients"))


def event_type_variants(tx: DataFrame) -> DataFrame:
    """Event-type spellings that share a normal form with another spelling.

    The features group by exact spelling, so such variants split one kind of
    transaction into several groups. The work runs on the distinct spellings only.
    """
    spellings = (tx.where(F.col("event_type").isNotNull())
                 .groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("normal_form", event_type_normal_form(F.col("event_type"))))
    per_form = Window.partitionBy("normal_form")
    return (spellings.withColumn("_n", F.count(F.lit(1)).over(per_form))
            .where(F.col("_n") >= 2)
            .select("event_type", "normal_form", "rows"))


def client_activity_span(tx: DataFrame) -> DataFrame:
    """Per client: first and last active day, active days, rows and distinct tx ids."""
    base = (tx.groupBy("client_id")
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"),
                 F.count(F.lit(1)).alias("transactions")))
    days = _distinct_count(tx, ["client_id"], "date", "active_days")
    txs = _distinct_count(tx, ["client_id"], "tx_id", "distinct_tx")
    out = join_null_safe(base, days, ["client_id"], "left")
    out = join_null_safe(out, txs, ["client_id"], "left")
    return out.select("client_id", "first_day", "last_day",
                      F.coalesce(F.col("active_days"), F.lit(0)).alias("active_days"),
                      "transactions", F.coalesce(F.col("distinct_tx"), F.lit(0)).alias("distinct_tx"))


def daily_totals(tx: DataFrame) -> DataFrame:
    """Per day across all clients: rows, distinct active clients, total and mean amount."""
    dated = tx.where(F.col("date").isNotNull())
    base = (dated.groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total_amount"),
                 F.avg("amount").alias("mean_amount")))
    clients = _distinct_count(dated, ["date"], "client_id", "clients")
    out = base.join(clients, "date", "left")
    return out.select("date", "rows", F.coalesce(F.col("clients"), F.lit(0)).alias("clients"),
                      "total_amount", "mean_amount")


def event_type_mix(tx: DataFrame) -> DataFrame:
    """Per client and exact event type: rows, share of the client's rows, mean amount."""
    groups = tx.groupBy("client_id", "event_type").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("amount").alias("mean_amount"))
    client_rows = F.sum("rows").over(Window.partitionBy("client_id"))
    return groups.select("client_id", "event_type", "rows",
                         (F.col("rows") / client_rows).alias("share"), "mean_amount")


def daily_feature_summary(features: DataFrame) -> DataFrame:
    """Per day of a daily feature table: clients, and per feature its mean and null count."""
    aggs = [F.count(F.lit(1)).alias("clients")]
    for f in ("daily_mean_amount", "mean_amount_30d", "mean_amount_by_event"):
        aggs += [F.avg(f).alias(f"mean_{f}"),
                 F.count(F.when(F.col(f).isNull(), True)).alias(f"nulls_{f}")]
    return features.groupBy("date").agg(*aggs)


def top_clients_by_volume(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` clients with the most rows (ties to the smaller id), with their share of all rows.

    The top-k is a global ``orderBy().limit()``, which Spark runs as a
    per-partition top-k followed by a merge of ``k`` rows per partition.
    """
    total = tx.agg(F.count(F.lit(1))).first()[0]
    top = (tx.where(F.col("client_id").isNotNull())
           .groupBy("client_id").agg(F.count(F.lit(1)).alias("rows"))
           .orderBy(F.col("rows").desc(), F.col("client_id").asc())
           .limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("client_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "client_id", "rows",
                      (F.col("rows") / F.lit(float(max(total, 1)))).alias("share"))


def clients_split_across_folds(tx: DataFrame) -> DataFrame:
    """Clients whose rows carry two or more distinct input folds."""
    return (tx.where(F.col("client_id").isNotNull())
            .groupBy("client_id")
            .agg(F.countDistinct("fold").alias("folds"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("folds") >= 2))
