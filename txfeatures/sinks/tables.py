"""Writers for feature tables.

All writes go through Spark's file commit protocol: files become visible only
when the job commits, so a stopped run leaves the previous table in place and
a rerun simply writes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txfeatures.schema import DAILY_FEATURES, HISTORY_PROFILE
from txfeatures.sources.parquet import read_feature_table


def table_path(base: str, name: str) -> str:
    """Folder of the named table below ``base``."""
    return f"{base.rstrip('/')}/{name}"


def write_feature_table(df: DataFrame, base: str, name: str, compression: str = "zstd") -> str:
    """Store ``df`` as table ``name`` below ``base``, replacing any earlier contents."""
    path = table_path(base, name)
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return path


def store_and_read(df: DataFrame, base: str, name: str,
                   schema: T.StructType = DAILY_FEATURES) -> DataFrame:
    """Write a named table and give back what was stored."""
    path = write_feature_table(df, base, name)
    return read_feature_table(df.sparkSession, path, schema)


def write_daily_partitions(df: DataFrame, path: str, compression: str = "snappy",
                           date_col: str = "date") -> None:
    """Write one ``date=`` folder per day present in ``df``, replacing only those days.

    Dynamic partition overwrite leaves every day that ``df`` does not carry
    untouched, and an empty ``df`` changes nothing. Rows are range-partitioned
    by (date, client) before the write: a large day is spread over several
    tasks, and each task writes a few sorted files instead of one per day.
    """
    key_cols = [date_col] + (["client_id"] if "client_id" in df.columns else [])
    laid_out = df.repartitionByRange(*key_cols).sortWithinPartitions(*key_cols)
    (laid_out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", compression)
     .partitionBy(date_col)
     .parquet(path))


def write_history_snapshot(df: DataFrame, path: str, compression: str = "snappy") -> str:
    """Replace the whole history-profile snapshot at ``path`` (list column included)."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return path


def read_history_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored history-profile snapshot with its declared schema."""
    return read_feature_table(spark, path, HISTORY_PROFILE)


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table with no rows and the given schema."""
    return spark.createDataFrame([], schema)


__all__ = [
    "empty_like",
    "read_history_snapshot",
    "store_and_read",
    "table_path",
    "write_daily_partitions",
    "write_feature_table",
    "write_history_snapshot",
]
