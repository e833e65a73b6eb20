"""Configured jobs on finished daily features: lookups for labelled months and a drift report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table, transactions
from txfeatures.jobs.features import client_daily_features_sql
from txfeatures.plans import drift, feature_strength, lookup
from txfeatures.plans.daily_features import client_daily_features


def features_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every labelled client and month, the client's latest daily features before that month."""
    return lookup.features_as_of(transactions(spark, base_dir), raw_table(spark, base_dir, "client_targets"))


FEATURES_AS_OF_SQL = """
WITH ask AS (SELECT DISTINCT client_id, month FROM client_targets),
seen AS (SELECT a.client_id, a.month, t.amount, t.event_type, CAST(t.event_time AS DATE) AS date,
                row_number() OVER (PARTITION BY a.client_id, a.month ORDER BY t.event_time DESC, t.tx_id DESC) AS k,
                avg(t.amount) OVER (PARTITION BY a.client_id, a.month, t.event_type) AS tm,
                max(CAST(t.event_time AS DATE)) OVER (PARTITION BY a.client_id, a.month) AS last_day
         FROM ask a JOIN trx t ON t.client_id = a.client_id AND t.event_time < a.month),
found AS (SELECT client_id, month, max(last_day) AS feature_date,
                 avg(amount) FILTER (WHERE date = last_day) AS daily_mean_amount,
                 avg(amount) FILTER (WHERE k <= 30) AS mean_amount_30d,
                 avg(tm) FILTER (WHERE date = last_day) AS mean_amount_by_event
          FROM seen GROUP BY client_id, month)
SELECT a.client_id, a.month, f.feature_date, date_diff('day', f.feature_date, CAST(a.month AS DATE)) AS age_days,
       f.daily_mean_amount, f.mean_amount_30d, f.mean_amount_by_event
FROM ask a LEFT JOIN found f USING (client_id, month)
"""


def feature_target_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labelled month, how well each daily feature tells clients with the outcome from those without."""
    return feature_strength.feature_target_strength(transactions(spark, base_dir), raw_table(spark, base_dir, "client_targets"))


FEATURE_TARGET_STRENGTH_SQL = f"""
WITH f AS ({FEATURES_AS_OF_SQL}),
long AS (SELECT l.month, l.target, u.feature, round(u.v, 6) AS v
         FROM (SELECT DISTINCT client_id, month, target FROM client_targets) l
         JOIN f ON f.client_id IS NOT DISTINCT FROM l.client_id AND f.month = l.month,
         LATERAL (VALUES ('daily_mean_amount', daily_mean_amount), ('mean_amount_30d', mean_amount_30d),
                         ('mean_amount_by_event', mean_amount_by_event)) u(feature, v)),
pair AS (SELECT p.month, p.feature, avg(CASE WHEN p.v > n.v THEN 1 WHEN p.v = n.v THEN 0.5 ELSE 0 END) AS separation
         FROM long p JOIN long n ON n.month = p.month AND n.feature = p.feature
         WHERE p.target = 1 AND n.target = 0 AND p.v IS NOT NULL AND n.v IS NOT NULL GROUP BY ALL)
SELECT month, feature, count(v) FILTER (WHERE target = 1) AS positives, count(v) FILTER (WHERE target = 0) AS negatives,
       count(*) - count(v) AS missing, any_value(separation) AS separation
FROM long LEFT JOIN pair USING (month, feature) GROUP BY month, feature
"""


def monthly_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each daily feature's distribution to the month before, over all days of the data."""
    tx = transactions(spark, base_dir)
    first, last = tx.agg(F.min("date"), F.max("date")).first()
    if first is None:
        tx = tx.limit(0)
    return drift.monthly_feature_drift(client_daily_features(tx, first or "1970-01-01", last or "1970-01-01"))


MONTHLY_FEATURE_DRIFT_SQL = f"""
WITH f AS ({client_daily_features_sql("trx", "1900-01-01", "2999-12-31")}),
long AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, u.feature, round(u.v, 6) AS v
         FROM f, LATERAL (VALUES ('daily_mean_amount', daily_mean_amount), ('mean_amount_30d', mean_amount_30d),
                                 ('mean_amount_by_event', mean_amount_by_event)) u(feature, v)),
months AS (SELECT month, feature, count(*) AS feature_rows, count(*) - count(v) AS missing, count(v) AS n
           FROM long GROUP BY ALL),
pair AS (SELECT month AS m, feature, v, 1 AS a, 0 AS b FROM long WHERE v IS NOT NULL
         UNION ALL
         SELECT CAST(month + INTERVAL 1 MONTH AS DATE), feature, v, 0, 1 FROM long WHERE v IS NOT NULL),
shares AS (SELECT m, feature, sum(a) OVER w AS ca, sum(b) OVER w AS cb, sum(a) OVER g AS na, sum(b) OVER g AS nb
       FROM pair WINDOW w AS (PARTITION BY m, feature ORDER BY v), g AS (PARTITION BY m, feature)),
d AS (SELECT m, feature, max(abs(ca / na - cb / nb)) AS drift FROM shares WHERE na > 0 AND nb > 0 GROUP BY ALL)
SELECT months.month, months.feature, feature_rows, missing, d.drift
FROM months LEFT JOIN d ON d.m = months.month AND d.feature = months.feature
"""
