"""How much stored daily features change once late-loaded rows arrive.

A daily feature row stored early is computed from the rows loaded by then.
Late rows can change it (the trailing mean of later rows, and the
whole-history event-type mean on every day of the client) or add client-days
that did not exist. This report compares the features computed from rows
loaded before a cutoff with those computed from all rows, per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.time import as_date, day_start
from txfeatures.operators.aggregates import join_null_safe
from txfeatures.plans.daily_features import client_daily_features

FEATURES = ("daily_mean_amount", "mean_amount_30d", "mean_amount_by_event")
# Relative tolerance: recomputing the same rows may sum them in another order.
TOLERANCE = 1e-9


def _differs(a: Column, b: Column) -> Column:
    both = a.isNotNull() & b.isNotNull()
    scale = F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | (both & (F.abs(a - b) > F.lit(TOLERANCE) * scale))


def feature_restatement(tx: DataFrame, first_day, last_day, loaded_before) -> DataFrame:
    """Per day in ``[first_day, last_day]``: feature rows as first stored and how many later changed.

    Columns: ``date, rows_before, rows_after, new_rows, changed_rows, share_changed``.
    ``rows_before`` are the client-days computed from rows loaded before
    ``loaded_before``; ``rows_after`` from all rows. ``new_rows`` exist only
    after; ``changed_rows`` exist in both with any feature different (null
    versus value counts as different). ``share_changed`` is changed over rows
    before, null when there were none.
    """
    first, last = as_date(first_day), as_date(last_day)
    early_rows = tx.where(F.col("loaded_at") < day_start(as_date(loaded_before)))
    before = client_daily_features(early_rows, first, last).select(
        "client_id", "date", *[F.col(f).alias(f"b_{f}") for f in FEATURES], F.lit(True).alias("_b"))
    after = client_daily_features(tx, first, last).select(
        "client_id", "date", *[F.col(f).alias(f"a_{f}") for f in FEATURES], F.lit(True).alias("_a"))
    both = join_null_safe(before, after, ["client_id", "date"], "full")
    changed = F.lit(False)
    for f in FEATURES:
        changed = changed | _differs(F.col(f"b_{f}"), F.col(f"a_{f}"))
    in_before, in_after = F.col("_b").isNotNull(), F.col("_a").isNotNull()
    per_day = (both.groupBy("date")
               .agg(F.count(F.when(in_before, True)).alias("rows_before"),
                    F.count(F.when(in_after, True)).alias("rows_after"),
                    F.count(F.when(in_after & ~in_before, True)).alias("new_rows"),
                    F.count(F.when(in_before & in_after & changed, True)).alias("changed_rows")))
    return per_day.withColumn(
        "share_changed",
        F.when(F.col("rows_before") > 0, F.col("changed_rows") / F.col("rows_before")))
