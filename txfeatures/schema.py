"""Declared schemas of the transaction input and the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

PARTNER_FEED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("currency", T.StringType()),
])

DAILY_FEATURES = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("daily_mean_amount", T.DoubleType()),
    T.StructField("mean_amount_30d", T.DoubleType()),
    T.StructField("mean_amount_by_event", T.DoubleType()),
])

DAY_PROFILE = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("mean_amount", T.DoubleType()),
    T.StructField("mean_amount_by_event", T.ArrayType(T.DoubleType(), True)),
])

HISTORY_PROFILE = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("mean_amount_daily", T.DoubleType()),
    T.StructField("mean_amount_30d", T.ArrayType(T.DoubleType(), True)),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("partition_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("run_kind", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

FILE_LOG = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("seen_at", T.TimestampNTZType()),
])

FEATURE_COLUMNS = [f.name for f in DAILY_FEATURES.fields]


def daily_features_schema(tx: DataFrame) -> T.StructType:
    """The daily feature columns with the client id type of ``tx``."""
    return T.StructType([T.StructField("client_id", tx.schema["client_id"].dataType), *DAILY_FEATURES.fields[1:]])
