"""Configured jobs: the partner text feed and features over both sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table, transactions
from txfeatures.plans.daily_features import client_daily_features
from txfeatures.session import work_dir
from txfeatures.sources import partner_feed

FEATURE_FIRST_DAY, FEATURE_LAST_DAY = "2024-03-01", "2024-03-31"

# Combined history order: time, then core rows before partner rows, then each side's own key.
COMBINED_TIE_BREAK = ("source_rank", "tx_id", "source_file", "line_no")


def _parsed_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    path = partner_feed.write_parsed_feed(partner_feed.parse_feed(raw_table(spark, base_dir, "trx_text")),
                                          work_dir(spark, "partner_feed"))
    return spark.read.parquet(path)


def ingest_partner_text_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed partner transactions; invalid lines are stored in quarantine beside them."""
    return partner_feed.valid_lines(_parsed_feed(spark, base_dir))


def partner_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner lines that fail parsing, with the first failing field."""
    return partner_feed.quarantined_lines(_parsed_feed(spark, base_dir))


def parse_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every partner line's event-time text with its parsed value."""
    return partner_feed.parse_timestamps(raw_table(spark, base_dir, "trx_text"))


def combined_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily features of March 2024 over core transactions plus valid partner lines."""
    core = transactions(spark, base_dir).select(
        "client_id", "event_time", "amount", "event_type", "date", F.lit(0).alias("source_rank"),
        "tx_id", F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("line_no"))
    feed = partner_feed.feed_as_transactions(
        partner_feed.valid_lines(partner_feed.parse_feed(raw_table(spark, base_dir, "trx_text"))))
    feed = feed.select("client_id", "event_time", "amount", "event_type", "date", F.lit(1).alias("source_rank"),
                       F.lit(None).cast("long").alias("tx_id"), "source_file", "line_no")
    return client_daily_features(core.unionByName(feed), FEATURE_FIRST_DAY, FEATURE_LAST_DAY,
                                 tie_break=COMBINED_TIE_BREAK)


_PARSED_SQL = r"""
WITH once AS (SELECT DISTINCT * FROM trx_text),
p AS (
  SELECT source_file, line_no, client_id AS raw_client_id, event_time AS raw_event_time, amount AS raw_amount,
         CASE WHEN regexp_full_match(trim(client_id), '[0-9]+')
              THEN TRY_CAST(trim(client_id) AS BIGINT) END AS cid,
         CASE WHEN regexp_full_match(trim(event_time), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(replace(trim(event_time), 'T', ' ') AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(trim(amount) AS DOUBLE) END AS amt,
         nullif(event_type, '') AS event_type, currency
  FROM once)
"""

INGEST_PARTNER_TEXT_FEED_SQL = _PARSED_SQL + """
SELECT source_file, line_no, cid AS client_id, ts AS event_time, amt AS amount, event_type, currency
FROM p WHERE cid IS NOT NULL AND ts IS NOT NULL AND amt IS NOT NULL
"""

PARTNER_FEED_QUARANTINE_SQL = _PARSED_SQL + """
SELECT source_file, line_no,
       CASE WHEN cid IS NULL THEN 'client_id' WHEN ts IS NULL THEN 'event_time' ELSE 'amount' END AS reason,
       raw_client_id AS client_id, raw_event_time AS event_time, raw_amount AS amount
FROM p WHERE cid IS NULL OR ts IS NULL OR amt IS NULL
"""

PARSE_TIMESTAMP_SQL = r"""
SELECT source_file, line_no, event_time,
       CASE WHEN regexp_full_match(trim(event_time), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(replace(trim(event_time), 'T', ' ') AS TIMESTAMP) END AS event_time_parsed
FROM trx_text
"""

COMBINED_DAILY_FEATURES_SQL = _PARSED_SQL + f""",
u AS (
  SELECT client_id, event_time, amount, event_type, 0 AS src, tx_id, NULL::VARCHAR AS source_file,
         NULL::BIGINT AS line_no FROM trx
  UNION ALL
  SELECT cid, ts, amt, event_type, 1, NULL::BIGINT, source_file, line_no FROM p
  WHERE cid IS NOT NULL AND ts IS NOT NULL AND amt IS NOT NULL),
e AS (
  SELECT *, CAST(event_time AS DATE) AS date, row_number() OVER h AS seq,
         avg(amount) OVER (h ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS r30,
         avg(amount) OVER (PARTITION BY client_id, event_type) AS tm
  FROM u WINDOW h AS (PARTITION BY client_id ORDER BY event_time ASC NULLS FIRST, src ASC,
                      tx_id ASC NULLS FIRST, source_file ASC NULLS FIRST, line_no ASC NULLS FIRST))
SELECT client_id, date, avg(amount) AS daily_mean_amount, last(r30 ORDER BY seq) AS mean_amount_30d,
       avg(tm) AS mean_amount_by_event
FROM e WHERE date BETWEEN DATE '{FEATURE_FIRST_DAY}' AND DATE '{FEATURE_LAST_DAY}'
GROUP BY client_id, date
"""


def partner_feed_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid partner lines that repeat a core transaction, to judge double counting."""
    valid = partner_feed.valid_lines(partner_feed.parse_feed(raw_table(spark, base_dir, "trx_text")))
    return partner_feed.overlap_with_core(valid, raw_table(spark, base_dir, "trx"))


PARTNER_FEED_OVERLAP_SQL = _PARSED_SQL + """,
core AS (SELECT client_id, event_time, amount, count(*) AS core_rows, min(tx_id) AS first_tx_id
         FROM trx WHERE client_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT p.source_file, p.line_no, p.cid AS client_id, p.ts AS event_time, p.amt AS amount,
       core.core_rows, core.first_tx_id
FROM p JOIN core ON p.cid = core.client_id AND p.ts = core.event_time AND p.amt = core.amount
WHERE p.cid IS NOT NULL AND p.ts IS NOT NULL AND p.amt IS NOT NULL
"""
