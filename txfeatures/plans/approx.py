"""Approximate summaries with bounded error and bounded memory per group.

All of them aggregate with mergeable sketches or summaries, so partial
aggregation reduces a hot group on the map side and no group's rows are
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.keys import in_client_sample

# HLL sketch size: 2^14 registers, about 0.8% relative standard error, and exact
# (coupon list or set mode) for small counts.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Items tracked by the heavy-client sketch; its count error is at most 3.5 / (the next power of
# two of this number) of all rows, below 0.03% here.
HEAVY_TRACKED = 10_000
HEAVY_ERROR = 3.5 / 16_384


def approx_distinct_clients_per_day(tx: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day, an HLL estimate of the number of distinct active clients."""
    rows = tx.where(F.col("date").isNotNull() & F.col("client_id").isNotNull())
    return (rows.groupBy("date")
            .agg(F.hll_sketch_agg("client_id", lg_k).alias("_sketch"))
            .select("date", F.round(F.hll_sketch_estimate("_sketch")).cast("long").alias("approx_clients")))


def approx_amount_quantiles(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per exact event type, approximate 50th, 90th and 99th percentiles of the amounts."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (tx.where(F.col("amount").isNotNull())
            .groupBy("event_type").agg(q.alias("_q"))
            .select("event_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_clients(tx: DataFrame, share: float = 0.01, tracked: int = HEAVY_TRACKED) -> DataFrame:
    """Clients holding at least ``share`` of all rows, with estimated row counts.

    One aggregation counts all rows and builds a mergeable frequent-items
    sketch of the client ids (``approx_top_k``). The sketch's count error is
    at most ``HEAVY_ERROR`` of all rows, so keeping clients whose estimate
    reaches ``share - HEAVY_ERROR`` keeps every client at or above ``share``,
    and none far below it.
    """
    k = max(1, int(round(2 / share)))
    summary = tx.agg(F.count(F.lit(1)).alias("_total"),
                     F.expr(f"approx_top_k(client_id, {k}, {tracked})").alias("_top"))
    items = summary.select("_total", F.explode("_top").alias("_i"))
    return (items.where(F.col("_i.item").isNotNull()
                        & (F.col("_i.count") >= (share - HEAVY_ERROR) * F.col("_total")))
            .select(F.col("_i.item").cast("long").alias("client_id"),
                    F.col("_i.count").cast("long").alias("est_rows")))


def sample_clients(tx: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row of a repeatable ``fraction`` of clients; a client's rows are all in or all out."""
    return tx.where(in_client_sample(F.col("client_id"), fraction, seed))
