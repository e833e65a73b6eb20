"""Features attached to every transaction row.

Positions and trailing means come from ``operators.history``.
Group means are computed by aggregation and joined back on the group key.
A hot join key is split by adaptive execution's skew-join handling, so no
window ever holds a hot client's whole history.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.operators.aggregates import client_event_type_means, join_null_safe
from txfeatures.operators.history import tie_columns, with_history_position, with_trailing_mean


def order_client_history(tx: DataFrame, *, tie_break: Sequence[str] | None = None) -> DataFrame:
    """Each row with its position ``seq`` in its client's history order."""
    cols = list(dict.fromkeys(["client_id", "tx_id", "event_time", *tie_columns(tx, tie_break)]))
    pos = with_history_position(tx.select(*cols), tie_break=tie_break)
    return pos.select("client_id", "seq", "tx_id", "event_time")


def rolling_mean_rows(tx: DataFrame, *, window_rows: int = 30, min_samples: int = 1,
                      tie_break: Sequence[str] | None = None) -> DataFrame:
    """Each row's trailing mean over itself and up to ``window_rows - 1`` earlier rows.

    Columns: ``client_id, seq, tx_id, event_time, amount, mean_amount_30d``.
    With ``min_samples > 1`` the mean is null unless that many amounts are present.
    """
    cols = list(dict.fromkeys(["client_id", "tx_id", "event_time", "amount", *tie_columns(tx, tie_break)]))
    rolled = with_trailing_mean(tx.select(*cols), rows=window_rows, min_samples=min_samples,
                                tie_break=tie_break)
    return rolled.select("client_id", "seq", "tx_id", "event_time", "amount", "mean_amount_30d")


def client_event_type_mean(tx: DataFrame) -> DataFrame:
    """Every row with the all-history mean amount of its client and exact event type."""
    means = client_event_type_means(tx)
    rows = tx.select("tx_id", "client_id", "event_type")
    return join_null_safe(rows, means, ["client_id", "event_type"], "left")


def same_day_event_type_mean(tx: DataFrame) -> DataFrame:
    """Every dated row with the mean amount of its client's same-day rows of its type."""
    dated = tx.where(F.col("event_time").isNotNull())
    means = dated.groupBy("client_id", "date", "event_type").agg(F.avg("amount").alias("mean_amount_by_event"))
    rows = dated.select("tx_id", "client_id", "date", "event_type")
    return join_null_safe(rows, means, ["client_id", "date", "event_type"], "left")
