"""Shared table readers for the configured jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txfeatures.sources.parquet import load_transactions


def table_file(base_dir: str, name: str) -> str:
    """Path of an input table inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared transaction table (validated, zoneless ``event_time``, ``date`` added)."""
    return load_transactions(spark, table_file(base_dir, "trx"))


def raw_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Any input table as stored."""
    return spark.read.parquet(table_file(base_dir, name))
