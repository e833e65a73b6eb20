"""Intermediate results on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txfeatures.session import ensure_checkpoint_dir, work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept below the checkpoint folder, so lost executors lose nothing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder below the checkpoint folder and read back.

    Smaller than a checkpoint, and a reader takes only the columns it needs.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
