"""Configured jobs: legacy day and history profiles and their list columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from txfeatures.functions.time import as_date
from txfeatures.jobs.common import transactions
from txfeatures.plans import profiles
from txfeatures.plans.runs import bucketed_features
from txfeatures.session import work_dir
from txfeatures.sinks.tables import read_history_snapshot, write_history_snapshot

PROFILE_DAY = "2024-05-15"
RANGE_START, RANGE_END = "2024-04-01", "2024-05-01"
EMPTY_EXTRA_DAY = "2022-06-01"
FEATURE_FIRST_DAY, FEATURE_LAST_DAY = "2024-03-01", "2024-03-31"


def client_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One day's profile per client."""
    return profiles.client_day_profile(transactions(spark, base_dir), PROFILE_DAY)


def _day_profile_sql(where: str) -> str:
    return f"""
WITH tx AS (SELECT *, CAST(event_time AS DATE) AS date FROM trx WHERE {where}),
m AS (SELECT *, avg(amount) OVER (PARTITION BY client_id, date, event_type) AS tm FROM tx)
SELECT client_id, date, avg(amount) AS mean_amount,
       list(tm ORDER BY event_time ASC, tx_id ASC) AS mean_amount_by_event
FROM m GROUP BY client_id, date
"""


CLIENT_DAY_PROFILE_SQL = _day_profile_sql(f"CAST(event_time AS DATE) = DATE '{PROFILE_DAY}'")
_RANGE_WHERE = (f"CAST(event_time AS DATE) >= DATE '{RANGE_START}' "
                f"AND CAST(event_time AS DATE) < DATE '{RANGE_END}'")
CLIENT_DAY_PROFILE_RANGE_SQL = _day_profile_sql(_RANGE_WHERE)


def client_day_profile_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day profiles of April 2024, stored one folder per non-empty day and read back.

    Requested days without rows are logged.
    """
    stored, _ = profiles.store_day_profiles(transactions(spark, base_dir), work_dir(spark, "day_profiles"),
                                            RANGE_START, RANGE_END)
    return stored


def order_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """April 2024 day profiles sorted by date, then client."""
    tx = transactions(spark, base_dir)
    return profiles.order_by_date(profiles.client_day_profile_range(tx, RANGE_START, RANGE_END))


ORDER_BY_DATE_SQL = f"""
SELECT date, client_id, mean_amount, mean_amount_by_event
FROM ({CLIENT_DAY_PROFILE_RANGE_SQL}) ORDER BY date ASC, client_id ASC NULLS FIRST
"""


def union_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day profiles computed one day at a time (April 2024 plus one empty day), concatenated."""
    tx = transactions(spark, base_dir)
    start, end = as_date(RANGE_START), as_date(RANGE_END)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days)] + [as_date(EMPTY_EXTRA_DAY)]
    return profiles.union_days(spark, [profiles.client_day_profile(tx, d) for d in days])


UNION_DAYS_SQL = CLIENT_DAY_PROFILE_RANGE_SQL


def client_history_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime mean and list of trailing 30-row means per client, stored as a snapshot and read back."""
    path = write_history_snapshot(profiles.client_history_profile(transactions(spark, base_dir)),
                                  work_dir(spark, "history_profile"))
    return read_history_snapshot(spark, path)


CLIENT_HISTORY_PROFILE_SQL = """
WITH e AS (SELECT client_id, amount, row_number() OVER h AS seq,
                  avg(amount) OVER (h ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS r30
           FROM trx WINDOW h AS (PARTITION BY client_id ORDER BY event_time ASC NULLS FIRST, tx_id ASC))
SELECT client_id, avg(amount) AS mean_amount_daily, list(r30 ORDER BY seq) AS mean_amount_30d
FROM e GROUP BY client_id
"""


def rolling_mean_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """List of trailing 30-row means per client."""
    return profiles.rolling_mean_list(transactions(spark, base_dir))


ROLLING_MEAN_LIST_SQL = f"SELECT client_id, mean_amount_30d AS r30 FROM ({CLIENT_HISTORY_PROFILE_SQL})"


def event_type_mean_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """List of whole-history event-type means per client, one per row."""
    return profiles.event_type_mean_list(transactions(spark, base_dir))


EVENT_TYPE_MEAN_LIST_SQL = """
WITH e AS (SELECT client_id, event_time, tx_id,
                  avg(amount) OVER (PARTITION BY client_id, event_type) AS tm FROM trx)
SELECT client_id, list(tm ORDER BY event_time ASC NULLS FIRST, tx_id ASC) AS means FROM e GROUP BY client_id
"""


def union_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """March 2024 daily features computed per client bucket, concatenated."""
    return bucketed_features(transactions(spark, base_dir), FEATURE_FIRST_DAY, FEATURE_LAST_DAY, 10)
