"""The partner text feed: CSV lines as text columns, parsed into typed transactions.

Each delivered line is kept once (a repeated line has the same file and
line number and the same content). A line whose client id, event time or
amount does not parse goes to quarantine with the first failing field,
never into the typed output. Valid and quarantined lines are produced by
one parse and written as one table partitioned by ``outcome``, so the feed
is read once and each side is read back by partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.text import empty_to_null, parse_amount_text, parse_client_id_text
from txfeatures.functions.time import event_date, parse_event_time_text

VALID, QUARANTINE = "valid", "quarantine"
LINE_KEY = ["source_file", "line_no"]
TYPED_COLUMNS = ["source_file", "line_no", "client_id", "event_time", "amount", "event_type", "currency"]
QUARANTINE_COLUMNS = ["source_file", "line_no", "reason", "client_id", "event_time", "amount"]


def parse_timestamps(lines: DataFrame) -> DataFrame:
    """Every line with its event-time text and the parsed value (null when it does not parse)."""
    return lines.select("source_file", "line_no", "event_time",
                        parse_event_time_text(F.col("event_time")).alias("event_time_parsed"))


def parse_feed(lines: DataFrame) -> DataFrame:
    """Distinct lines with raw text, typed values, the failing field and the outcome.

    Columns: ``source_file, line_no, raw_client_id, raw_event_time, raw_amount,
    client_id, event_time, amount, event_type, currency, reason, outcome``.
    """
    once = lines.dropDuplicates(LINE_KEY)
    cid = parse_client_id_text(F.col("client_id"))
    ts = parse_event_time_text(F.col("event_time"))
    amt = parse_amount_text(F.col("amount"))
    parsed = once.select(
        "source_file", "line_no",
        F.col("client_id").alias("raw_client_id"), F.col("event_time").alias("raw_event_time"),
        F.col("amount").alias("raw_amount"),
        cid.alias("client_id"), ts.alias("event_time"), amt.alias("amount"),
        empty_to_null(F.col("event_type")).alias("event_type"), "currency")
    reason = (F.when(F.col("client_id").isNull(), F.lit("client_id"))
              .when(F.col("event_time").isNull(), F.lit("event_time"))
              .when(F.col("amount").isNull(), F.lit("amount")))
    return (parsed.withColumn("reason", reason)
            .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE))))


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Typed transactions of the lines that parsed."""
    return parsed.where(F.col("outcome") == VALID).select(*TYPED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that failed, with the first failing field and their raw text."""
    return parsed.where(F.col("outcome") == QUARANTINE).select(
        "source_file", "line_no", "reason", F.col("raw_client_id").alias("client_id"),
        F.col("raw_event_time").alias("event_time"), F.col("raw_amount").alias("amount"))


def write_parsed_feed(parsed: DataFrame, path: str) -> str:
    """Store valid and quarantined lines together, one folder per outcome.

    Both folders are replaced, also if one outcome has no lines any more.
    """
    (parsed.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "static")
     .partitionBy("outcome").parquet(path))
    return path


def feed_as_transactions(valid: DataFrame) -> DataFrame:
    """Valid partner lines in the transaction layout, with ``date`` and their line key."""
    return valid.select("client_id", "event_time", "amount", "event_type", "source_file", "line_no",
                        event_date(F.col("event_time")).alias("date"))


def overlap_with_core(valid: DataFrame, core: DataFrame) -> DataFrame:
    """Valid partner lines that repeat a core transaction: same client, event time and amount.

    The core rows are first reduced to one row per (client, time, amount) with
    their number of copies and smallest tx id, so the join runs on aggregated
    keys. The time in the key spreads even a very active client's rows.
    Columns: ``source_file, line_no, client_id, event_time, amount, core_rows, first_tx_id``.
    """
    keys = ["client_id", "event_time", "amount"]
    core_keys = (core.where(F.col("client_id").isNotNull() & F.col("event_time").isNotNull()
                            & F.col("amount").isNotNull())
                 .groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("core_rows"), F.min("tx_id").alias("first_tx_id")))
    return (valid.select("source_file", "line_no", *keys)
            .join(core_keys, keys, "inner")
            .select("source_file", "line_no", *keys, "core_rows", "first_tx_id"))
