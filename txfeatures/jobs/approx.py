"""Configured jobs: approximate summaries and the client sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txfeatures.functions.keys import SAMPLE_RESOLUTION
from txfeatures.jobs.common import raw_table, transactions
from txfeatures.plans import approx

SAMPLE_FRACTION, SAMPLE_SEED = 0.01, 42


def approx_distinct_clients_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct active clients per day."""
    return approx.approx_distinct_clients_per_day(transactions(spark, base_dir))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate amount percentiles per event type."""
    return approx.approx_amount_quantiles(raw_table(spark, base_dir, "trx"))


def approx_heavy_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients holding at least 1% of all rows."""
    return approx.approx_heavy_clients(raw_table(spark, base_dir, "trx"))


def sample_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of a repeatable 1% sample of clients."""
    tx = raw_table(spark, base_dir, "trx")
    return approx.sample_clients(tx, SAMPLE_FRACTION, SAMPLE_SEED).select(
        "tx_id", "client_id", "event_time", "amount", "event_type")


SAMPLE_CLIENTS_SQL = f"""
SELECT tx_id, client_id, event_time, amount, event_type FROM trx
WHERE client_id IS NOT NULL
  AND (('0x' || substr(md5('{SAMPLE_SEED}:' || CAST(client_id AS VARCHAR)), 1, 8))::BIGINT)
      % {SAMPLE_RESOLUTION} < {int(round(SAMPLE_FRACTION * SAMPLE_RESOLUTION))}
"""
