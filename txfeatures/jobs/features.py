"""Configured jobs: loading, filters, checks and the daily client features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.functions.keys import client_bucket_portable
from txfeatures.jobs.common import raw_table, transactions
from txfeatures.operators import aggregates, checks, filters
from txfeatures.plans import daily_features as plans
from txfeatures.plans import row_features

# Parameters of the scheduled runs.
FEATURE_FIRST_DAY, FEATURE_LAST_DAY = "2024-03-01", "2024-03-31"
PROFILE_DAY = "2024-05-15"
BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY = "2024-01-01", "2024-06-30"
SPINE_FIRST_DAY, SPINE_LAST_DAY = "2022-12-01", "2024-07-31"
N_BUCKETS = 10
MIN_SAMPLES = 5

TX_COLUMNS = ["tx_id", "client_id", "event_time", "amount", "event_type"]


def load_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row, validated, with a zoneless ``event_time`` and its ``date``."""
    return transactions(spark, base_dir)


LOAD_TRANSACTIONS_SQL = "SELECT *, CAST(event_time AS DATE) AS date FROM trx"


def derive_event_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's calendar day."""
    return transactions(spark, base_dir).select("tx_id", "event_time", "date")


DERIVE_EVENT_DATE_SQL = "SELECT tx_id, event_time, CAST(event_time AS DATE) AS date FROM trx"


def filter_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of one day."""
    return filters.filter_day(transactions(spark, base_dir), PROFILE_DAY).select(*TX_COLUMNS)


FILTER_DAY_SQL = f"""
SELECT tx_id, client_id, event_time, amount, event_type FROM trx
WHERE event_time >= TIMESTAMP '{PROFILE_DAY} 00:00:00'
  AND event_time < TIMESTAMP '{PROFILE_DAY} 00:00:00' + INTERVAL 1 DAY
"""


def filter_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of a date range, both ends included."""
    tx = transactions(spark, base_dir)
    return filters.filter_date_range(tx, FEATURE_FIRST_DAY, FEATURE_LAST_DAY).select(*TX_COLUMNS)


FILTER_DATE_RANGE_SQL = f"""
SELECT tx_id, client_id, event_time, amount, event_type FROM trx
WHERE CAST(event_time AS DATE) BETWEEN DATE '{FEATURE_FIRST_DAY}' AND DATE '{FEATURE_LAST_DAY}'
"""


def filter_client_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row with its client bucket (a portable hash, so other engines agree)."""
    tx = raw_table(spark, base_dir, "trx")
    return tx.select("tx_id", "client_id", client_bucket_portable(F.col("client_id"), N_BUCKETS).alias("bucket"))


FILTER_CLIENT_BUCKET_SQL = f"""
SELECT tx_id, client_id,
       CAST(coalesce((('0x' || substr(md5(CAST(client_id AS VARCHAR)), 1, 8))::BIGINT) % {N_BUCKETS}, 0)
            AS INTEGER) AS bucket
FROM trx
"""


def require_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction table after the required-column check."""
    return checks.require_columns(raw_table(spark, base_dir, "trx")).select(*TX_COLUMNS)


REQUIRE_COLUMNS_SQL = "SELECT tx_id, client_id, event_time, amount, event_type FROM trx"


def require_non_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction table after the non-empty check."""
    return checks.require_non_empty(raw_table(spark, base_dir, "trx")).select(*TX_COLUMNS)


REQUIRE_NON_EMPTY_SQL = REQUIRE_COLUMNS_SQL


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of transaction rows."""
    return aggregates.row_count(raw_table(spark, base_dir, "trx"))


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM trx"


def empty_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of the spine without any transaction."""
    return checks.empty_days(transactions(spark, base_dir), SPINE_FIRST_DAY, SPINE_LAST_DAY)


EMPTY_DAYS_SQL = f"""
SELECT CAST(d AS DATE) AS date
FROM range(DATE '{SPINE_FIRST_DAY}', DATE '{SPINE_LAST_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT CAST(event_time AS DATE) FROM trx WHERE event_time IS NOT NULL)
"""


def client_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three daily features per client and active day of March 2024."""
    return plans.client_daily_features(transactions(spark, base_dir), FEATURE_FIRST_DAY, FEATURE_LAST_DAY)


def client_daily_features_sql(table: str, first_day: str, last_day: str) -> str:
    """The daily features stated over the rows of ``table`` (which has a tie-break ``tx_id``)."""
    return f"""
WITH tx AS (SELECT *, CAST(event_time AS DATE) AS date FROM {table}),
enriched AS (
  SELECT *, row_number() OVER h AS seq,
         avg(amount) OVER (h ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS r30,
         avg(amount) OVER (PARTITION BY client_id, event_type) AS tm
  FROM tx
  WINDOW h AS (PARTITION BY client_id ORDER BY event_time ASC NULLS FIRST, tx_id ASC)
)
SELECT client_id, date, avg(amount) AS daily_mean_amount,
       last(r30 ORDER BY seq) AS mean_amount_30d, avg(tm) AS mean_amount_by_event
FROM enriched
WHERE date BETWEEN DATE '{first_day}' AND DATE '{last_day}'
GROUP BY client_id, date
"""


CLIENT_DAILY_FEATURES_SQL = client_daily_features_sql("trx", FEATURE_FIRST_DAY, FEATURE_LAST_DAY)


def daily_mean_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean amount and rows per client and day."""
    return aggregates.daily_mean_amount(transactions(spark, base_dir))


DAILY_MEAN_AMOUNT_SQL = """
SELECT client_id, CAST(event_time AS DATE) AS date, avg(amount) AS daily_mean_amount, count(*) AS n_rows
FROM trx WHERE event_time IS NOT NULL GROUP BY ALL
"""


def end_of_day_rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 30-row mean after each client's last row of each day."""
    return plans.end_of_day_rolling_means(transactions(spark, base_dir))


END_OF_DAY_ROLLING_MEAN_SQL = """
WITH e AS (
  SELECT client_id, CAST(event_time AS DATE) AS date, row_number() OVER h AS seq,
         avg(amount) OVER (h ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS r30
  FROM trx WINDOW h AS (PARTITION BY client_id ORDER BY event_time ASC NULLS FIRST, tx_id ASC))
SELECT client_id, date, last(r30 ORDER BY seq) AS mean_amount_30d
FROM e WHERE date IS NOT NULL GROUP BY client_id, date
"""


def daily_event_type_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the whole-history event-type means over each client-day's rows."""
    return plans.daily_event_type_baseline(transactions(spark, base_dir))


DAILY_EVENT_TYPE_BASELINE_SQL = """
WITH e AS (SELECT client_id, CAST(event_time AS DATE) AS date,
                  avg(amount) OVER (PARTITION BY client_id, event_type) AS tm FROM trx)
SELECT client_id, date, avg(tm) AS mean_amount_by_event FROM e WHERE date IS NOT NULL GROUP BY ALL
"""


def client_mean_for_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean amount per client on one day."""
    day = filters.filter_day(transactions(spark, base_dir), PROFILE_DAY)
    return aggregates.client_mean_for_day(day)


CLIENT_MEAN_FOR_DAY_SQL = f"""
SELECT client_id, avg(amount) AS mean_amount FROM trx
WHERE CAST(event_time AS DATE) = DATE '{PROFILE_DAY}' GROUP BY client_id
"""


def client_lifetime_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean amount per client over all history."""
    return aggregates.client_lifetime_mean(transactions(spark, base_dir))


CLIENT_LIFETIME_MEAN_SQL = "SELECT client_id, avg(amount) AS mean_amount_daily FROM trx GROUP BY client_id"


def rolling_mean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 30-row mean on every row."""
    return row_features.rolling_mean_rows(transactions(spark, base_dir))


ROLLING_MEAN_ROWS_SQL = """
SELECT client_id, row_number() OVER h AS seq, tx_id, event_time, amount,
       avg(amount) OVER (h ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mean_amount_30d
FROM trx WINDOW h AS (PARTITION BY client_id ORDER BY event_time ASC NULLS FIRST, tx_id ASC)
"""


def rolling_mean_min_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 30-row mean that needs at least five amounts."""
    rolled = row_features.rolling_mean_rows(transactions(spark, base_dir), min_samples=MIN_SAMPLES)
    return rolled.select("client_id", "seq", "tx_id", "mean_amount_30d")


ROLLING_MEAN_MIN_SAMPLES_SQL = f"""
SELECT client_id, row_number() OVER h AS seq, tx_id,
       CASE WHEN count(amount) OVER (h ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= {MIN_SAMPLES}
            THEN avg(amount) OVER (h ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS mean_amount_30d
FROM trx WINDOW h AS (PARTITION BY client_id ORDER BY event_time ASC NULLS FIRST, tx_id ASC)
"""


def order_client_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's position in its client's history."""
    return row_features.order_client_history(transactions(spark, base_dir))


ORDER_CLIENT_HISTORY_SQL = """
SELECT client_id, row_number() OVER (PARTITION BY client_id ORDER BY event_time ASC NULLS FIRST, tx_id ASC)
       AS seq, tx_id, event_time
FROM trx
"""


def client_event_type_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-history client and event-type mean on every row."""
    return row_features.client_event_type_mean(transactions(spark, base_dir))


CLIENT_EVENT_TYPE_MEAN_SQL = """
SELECT tx_id, client_id, event_type,
       avg(amount) OVER (PARTITION BY client_id, event_type) AS mean_amount_by_event
FROM trx
"""


def same_day_event_type_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-day client and event-type mean on every dated row."""
    return row_features.same_day_event_type_mean(transactions(spark, base_dir))


SAME_DAY_EVENT_TYPE_MEAN_SQL = """
SELECT tx_id, client_id, CAST(event_time AS DATE) AS date, event_type,
       avg(amount) OVER (PARTITION BY client_id, CAST(event_time AS DATE), event_type) AS mean_amount_by_event
FROM trx WHERE event_time IS NOT NULL
"""


def rolling_mean_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean amount over the 30 calendar days ending on each active day."""
    return plans.rolling_mean_days(transactions(spark, base_dir))


ROLLING_MEAN_DAYS_SQL = """
WITH d AS (SELECT client_id, CAST(event_time AS DATE) AS date, sum(amount) AS s, count(amount) AS c
           FROM trx WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT client_id, date,
       sum(s) OVER w / NULLIF(sum(c) OVER w, 0) AS mean_amount_30d_calendar
FROM d WINDOW w AS (PARTITION BY client_id ORDER BY date
                    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""


def calendar_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily features with the 30-day mean over calendar days."""
    return plans.calendar_daily_features(transactions(spark, base_dir), FEATURE_FIRST_DAY, FEATURE_LAST_DAY)


CALENDAR_DAILY_FEATURES_SQL = f"""
WITH tx AS (SELECT *, CAST(event_time AS DATE) AS date FROM trx WHERE event_time IS NOT NULL),
r AS (SELECT a.client_id, a.date, a.amount,
             avg(a.amount) OVER (PARTITION BY a.client_id, a.event_type) AS tm FROM tx a),
cal AS (SELECT k.client_id, k.date,
               (SELECT avg(b.amount) FROM tx b
                WHERE b.client_id IS NOT DISTINCT FROM k.client_id
                  AND b.date BETWEEN k.date - INTERVAL 29 DAY AND k.date) AS m
        FROM (SELECT DISTINCT client_id, date FROM tx
              WHERE date BETWEEN DATE '{FEATURE_FIRST_DAY}' AND DATE '{FEATURE_LAST_DAY}') k)
SELECT r.client_id, r.date, avg(r.amount) AS daily_mean_amount,
       any_value(cal.m) AS mean_amount_30d_calendar, avg(r.tm) AS mean_amount_by_event
FROM r JOIN cal ON r.client_id IS NOT DISTINCT FROM cal.client_id AND r.date = cal.date
GROUP BY r.client_id, r.date
"""


def point_in_time_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily features that only look at rows up to each day's end."""
    return plans.point_in_time_daily_features(transactions(spark, base_dir),
                                              BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


POINT_IN_TIME_DAILY_FEATURES_SQL = f"""
WITH tx AS (SELECT *, CAST(event_time AS DATE) AS date FROM trx WHERE event_time IS NOT NULL),
e AS (SELECT *, row_number() OVER h AS seq,
             avg(amount) OVER (h ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS r30,
             avg(amount) OVER (PARTITION BY client_id, event_type ORDER BY date
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tm
      FROM tx WINDOW h AS (PARTITION BY client_id ORDER BY event_time ASC, tx_id ASC))
SELECT client_id, date, avg(amount) AS daily_mean_amount, last(r30 ORDER BY seq) AS mean_amount_30d,
       avg(tm) AS mean_amount_by_event
FROM e WHERE date BETWEEN DATE '{BACKFILL_FIRST_DAY}' AND DATE '{BACKFILL_LAST_DAY}'
GROUP BY client_id, date
"""
