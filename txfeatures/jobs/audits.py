"""Configured jobs that explain stored features: as their runs left them, and what one load changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txfeatures.jobs.common import raw_table, transactions
from txfeatures.jobs.features import client_daily_features_sql
from txfeatures.plans import as_stored, feature_changes

LOAD_DAY = "2024-05-16"


def features_as_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table rebuilt day by day from what each day's last successful run had seen."""
    return as_stored.features_as_stored(transactions(spark, base_dir), raw_table(spark, base_dir, "partition_runs"))


FEATURES_AS_STORED_SQL = """
WITH run AS (SELECT partition_date AS date, run_id, started_at FROM partition_runs WHERE status = 'SUCCESS'
             QUALIFY row_number() OVER (PARTITION BY partition_date ORDER BY finished_at DESC NULLS LAST, run_id DESC) = 1),
active AS (SELECT DISTINCT r.date, r.run_id, r.started_at, t.client_id
           FROM run r JOIN trx t ON CAST(t.event_time AS DATE) = r.date AND t.loaded_at < r.started_at),
seen AS (SELECT a.date, a.run_id, a.client_id, t.amount, t.event_time, t.tx_id, CAST(t.event_time AS DATE) AS day,
                coalesce(CAST(t.event_time AS DATE) <= a.date, true) AS past,
                avg(t.amount) OVER (PARTITION BY a.date, a.client_id, t.event_type) AS tm
         FROM active a JOIN trx t ON t.client_id IS NOT DISTINCT FROM a.client_id AND t.loaded_at < a.started_at),
placed AS (SELECT *, row_number() OVER (PARTITION BY date, client_id, past
                                        ORDER BY event_time DESC NULLS LAST, tx_id DESC) AS back FROM seen)
SELECT client_id, date, run_id, avg(amount) FILTER (WHERE day = date) AS daily_mean_amount,
       avg(amount) FILTER (WHERE past AND back <= 30) AS mean_amount_30d,
       avg(tm) FILTER (WHERE day = date) AS mean_amount_by_event
FROM placed GROUP BY client_id, date, run_id
"""


def changed_client_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client-days whose daily features the load of 2024-05-16 added or changed."""
    return feature_changes.changed_client_days(transactions(spark, base_dir), LOAD_DAY)


def _features_of_rows_loaded_before(moment: str) -> str:
    return client_daily_features_sql(f"(SELECT * FROM trx WHERE loaded_at < {moment})", "1900-01-01", "2999-12-31")


_FEATURES = ("daily_mean_amount", "mean_amount_30d", "mean_amount_by_event")
_DIFFERENT = " OR ".join(f"(o.{f} IS NULL) <> (n.{f} IS NULL) OR abs(o.{f} - n.{f}) > 0.000001" for f in _FEATURES)

CHANGED_CLIENT_DAYS_SQL = f"""
SELECT n.client_id, n.date, CASE WHEN o.date IS NULL THEN 'new' ELSE 'changed' END AS change,
       {", ".join(f"o.{f} AS old_{f}" for f in _FEATURES)}, {", ".join(f"n.{f} AS new_{f}" for f in _FEATURES)}
FROM ({_features_of_rows_loaded_before(f"TIMESTAMP '{LOAD_DAY}' + INTERVAL 1 DAY")}) n
LEFT JOIN ({_features_of_rows_loaded_before(f"TIMESTAMP '{LOAD_DAY}'")}) o
       ON o.client_id IS NOT DISTINCT FROM n.client_id AND o.date = n.date
WHERE o.date IS NULL OR {_DIFFERENT}
"""
