"""Last ``k`` rows per key in history order, without gathering a hot key in one task.

Spark applies the limit of a ranked window on both sides of the shuffle. Each task that reads rows passes on at
most ``k`` of a key, so a hot key is small before its rows meet.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_rows_per_key(df: DataFrame, k: int, *, key: str = "client_id", time: str = "event_time",
                      tie_break: Sequence[str] = ("tx_id",), rank: str = "rank_from_last") -> DataFrame:
    """The last ``k`` rows of each key in history order (time ascending, nulls first).

    Adds ``rank_from_last`` (1 = the key's last row). Exact copies may take
    either of their ranks, and their columns are identical.
    """
    order = [F.col(c).desc_nulls_last() for c in (time, *tie_break)]
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col(rank) <= k)
