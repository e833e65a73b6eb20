"""Configured jobs: data-quality and monitoring reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txfeatures.jobs.common import raw_table, transactions
from txfeatures.jobs.features import client_daily_features_sql
from txfeatures.plans import reports, restatement
from txfeatures.plans.daily_features import client_daily_features
from txfeatures.session import work_dir
from txfeatures.sinks.tables import write_feature_table
from txfeatures.schema import TRANSACTIONS
from txfeatures.sources.parquet import read_feature_table

SUMMARY_FIRST_DAY, SUMMARY_LAST_DAY = "2024-01-01", "2024-06-30"
TOP_K = 20


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day: rows, rows two or more days late, and the largest lag."""
    return reports.late_arrival_report(transactions(spark, base_dir))


LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (SELECT CAST(event_time AS DATE) AS date,
                  datediff('day', CAST(event_time AS DATE), CAST(loaded_at AS DATE)) AS lag
           FROM trx WHERE event_time IS NOT NULL)
SELECT date, count(*) AS rows, count(*) FILTER (WHERE lag >= 2) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM t GROUP BY date
"""


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids delivered more than once."""
    return reports.duplicate_deliveries(raw_table(spark, base_dir, "trx"))


DUPLICATE_DELIVERIES_SQL = """
SELECT tx_id, count(*) AS copies, min(client_id) AS client_id, min(loaded_at) AS loaded_at
FROM trx GROUP BY tx_id HAVING count(*) >= 2
"""


def dedup_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction id once, stored as a table and read back."""
    table = write_feature_table(reports.dedup_transactions(raw_table(spark, base_dir, "trx")),
                                work_dir(spark, "tables"), "transactions_deduplicated")
    return read_feature_table(spark, table, TRANSACTIONS)


DEDUP_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM trx"


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fold: rows, nulls, extra copies, negative amounts and clients."""
    return reports.data_quality_report(raw_table(spark, base_dir, "trx"))


DATA_QUALITY_REPORT_SQL = """
SELECT fold, count(*) AS rows,
       count(*) FILTER (WHERE client_id IS NULL) AS null_client,
       count(*) FILTER (WHERE event_time IS NULL) AS null_time,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount,
       count(*) FILTER (WHERE event_type IS NULL) AS null_type,
       count(*) - count(DISTINCT tx_id) AS extra_copies,
       count(*) FILTER (WHERE amount < 0) AS negative_amounts,
       count(DISTINCT client_id) AS clients
FROM trx GROUP BY fold
"""


def event_type_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-type spellings that differ only in case or white space from another spelling."""
    return reports.event_type_variants(raw_table(spark, base_dir, "trx"))


EVENT_TYPE_VARIANTS_SQL = r"""
WITH s AS (SELECT event_type, count(*) AS rows FROM trx WHERE event_type IS NOT NULL GROUP BY 1),
n AS (SELECT event_type, rows,
             regexp_replace(lower(trim(regexp_replace(event_type,
               '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]',
               ' ', 'g'))), '[ _]+', '_', 'g') AS normal_form
      FROM s)
SELECT event_type, normal_form, rows FROM n
WHERE normal_form IN (SELECT normal_form FROM n GROUP BY 1 HAVING count(*) >= 2)
"""


def client_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client: first and last day, active days, rows and distinct tx ids."""
    return reports.client_activity_span(transactions(spark, base_dir))


CLIENT_ACTIVITY_SPAN_SQL = """
SELECT client_id, min(CAST(event_time AS DATE)) AS first_day, max(CAST(event_time AS DATE)) AS last_day,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days, count(*) AS transactions,
       count(DISTINCT tx_id) AS distinct_tx
FROM trx GROUP BY client_id
"""


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: rows, active clients, total and mean amount."""
    return reports.daily_totals(transactions(spark, base_dir))


DAILY_TOTALS_SQL = """
SELECT CAST(event_time AS DATE) AS date, count(*) AS rows, count(DISTINCT client_id) AS clients,
       sum(amount) AS total_amount, avg(amount) AS mean_amount
FROM trx WHERE event_time IS NOT NULL GROUP BY 1
"""


def event_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client and event type: rows, share of the client's rows, mean amount."""
    return reports.event_type_mix(raw_table(spark, base_dir, "trx"))


EVENT_TYPE_MIX_SQL = """
SELECT client_id, event_type, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY client_id) AS share, avg(amount) AS mean_amount
FROM trx GROUP BY client_id, event_type
"""


def daily_feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of the first half of 2024: monitoring summary of the daily feature rows."""
    features = client_daily_features(transactions(spark, base_dir), SUMMARY_FIRST_DAY, SUMMARY_LAST_DAY)
    return reports.daily_feature_summary(features)


DAILY_FEATURE_SUMMARY_SQL = f"""
SELECT date, count(*) AS clients,
       avg(daily_mean_amount) AS mean_daily_mean_amount,
       count(*) FILTER (WHERE daily_mean_amount IS NULL) AS nulls_daily_mean_amount,
       avg(mean_amount_30d) AS mean_mean_amount_30d,
       count(*) FILTER (WHERE mean_amount_30d IS NULL) AS nulls_mean_amount_30d,
       avg(mean_amount_by_event) AS mean_mean_amount_by_event,
       count(*) FILTER (WHERE mean_amount_by_event IS NULL) AS nulls_mean_amount_by_event
FROM ({client_daily_features_sql("trx", SUMMARY_FIRST_DAY, SUMMARY_LAST_DAY)}) GROUP BY date
"""


def top_clients_by_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 clients with the most rows."""
    return reports.top_clients_by_volume(raw_table(spark, base_dir, "trx"), TOP_K)


TOP_CLIENTS_BY_VOLUME_SQL = f"""
WITH c AS (SELECT client_id, count(*) AS rows FROM trx WHERE client_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, client_id ASC) AS INTEGER) AS rank, client_id, rows,
       rows / (SELECT count(*) FROM trx) AS share
FROM c ORDER BY rows DESC, client_id ASC LIMIT {TOP_K}
"""


def clients_split_across_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients whose rows carry more than one input fold."""
    return reports.clients_split_across_folds(raw_table(spark, base_dir, "trx"))


CLIENTS_SPLIT_ACROSS_FOLDS_SQL = """
SELECT client_id, count(DISTINCT fold) AS folds, count(*) AS rows
FROM trx WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(DISTINCT fold) >= 2
"""


RESTATEMENT_FIRST_DAY, RESTATEMENT_LAST_DAY = "2024-01-01", "2024-03-31"
RESTATEMENT_LOADED_BEFORE = "2024-04-01"


def feature_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of 2024-Q1: feature rows as stored from rows loaded before April, and how many
    changed or appeared once all later-loaded rows are counted."""
    return restatement.feature_restatement(transactions(spark, base_dir), RESTATEMENT_FIRST_DAY,
                                           RESTATEMENT_LAST_DAY, RESTATEMENT_LOADED_BEFORE)


def _restatement_sql() -> str:
    before = client_daily_features_sql(
        f"(SELECT * FROM trx WHERE loaded_at < TIMESTAMP '{RESTATEMENT_LOADED_BEFORE} 00:00:00')",
        RESTATEMENT_FIRST_DAY, RESTATEMENT_LAST_DAY)
    after = client_daily_features_sql("trx", RESTATEMENT_FIRST_DAY, RESTATEMENT_LAST_DAY)
    diff = " OR ".join(
        f"(b.{f} IS NULL) <> (a.{f} IS NULL) OR abs(b.{f} - a.{f}) > 1e-9 * greatest(1.0, abs(b.{f}), abs(a.{f}))"
        for f in ("daily_mean_amount", "mean_amount_30d", "mean_amount_by_event"))
    return f"""
WITH b AS ({before}), a AS ({after}),
j AS (SELECT coalesce(a.date, b.date) AS date, b.date IS NOT NULL AS in_b, a.date IS NOT NULL AS in_a,
             coalesce({diff}, false) AS changed
      FROM b FULL OUTER JOIN a ON b.client_id IS NOT DISTINCT FROM a.client_id AND b.date = a.date)
SELECT date, count(*) FILTER (WHERE in_b) AS rows_before, count(*) FILTER (WHERE in_a) AS rows_after,
       count(*) FILTER (WHERE in_a AND NOT in_b) AS new_rows,
       count(*) FILTER (WHERE in_a AND in_b AND changed) AS changed_rows,
       CASE WHEN count(*) FILTER (WHERE in_b) > 0
            THEN count(*) FILTER (WHERE in_a AND in_b AND changed) / count(*) FILTER (WHERE in_b) END
           AS share_changed
FROM j GROUP BY date
"""


FEATURE_RESTATEMENT_SQL = _restatement_sql()
