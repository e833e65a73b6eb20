"""What one night's load changes in the daily features, for readers that keep a copy of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.time import as_date, day_start
from txfeatures.operators.aggregates import join_null_safe
from txfeatures.plans.daily_features import client_daily_features
from txfeatures.schema import FEATURE_COLUMNS

FEATURES = FEATURE_COLUMNS[2:]
#: Values closer than this count as equal: the same rows may be summed in another order.
TOLERANCE = 1e-6


def features_differ(a: Column, b: Column, tolerance: float = TOLERANCE) -> Column:
    """Exactly one value is null, or they are more than ``tolerance`` apart (NaN equals NaN)."""
    apart = ~a.eqNullSafe(b) & (F.isnan(a) | F.isnan(b) | (F.abs(a - b) > tolerance))
    return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))


def changed_client_days(tx: DataFrame, load_day) -> DataFrame:
    """Every client-day that the rows loaded on ``load_day`` add (``new``) or alter (``changed``), with old and new features.

    A row changes its own day, the trailing mean of later days, and each day on which its client has the same event type.
    It never touches another client, so only the clients of that load are computed, with both states side by side in
    one pass. Rows without a load time take no part.
    """
    day = as_date(load_day)
    start, end = day_start(day), day_start(day + dt.timedelta(days=1))
    loaded = tx.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)).select("client_id").distinct()
    known = join_null_safe(tx.where(F.col("loaded_at") < end), loaded, ["client_id"])
    states = F.when(F.col("loaded_at") < start, F.array(F.lit("old"), F.lit("new"))).otherwise(F.array(F.lit("new")))
    features = client_daily_features(known.withColumn("state", F.explode(states)), keys=("client_id", "state"))
    # The two states of a day come from different tasks, so aggregating before the shuffle would only take memory.
    of = lambda state, value: F.max(F.when(F.col("state") == state, value))
    both = (features.repartition("client_id").groupBy("client_id", "date")
            .agg(of("old", F.lit(True)).alias("known"),
                 *[of(state, F.col(name)).alias(f"{state}_{name}") for state in ("old", "new") for name in FEATURES]))
    changed = F.lit(False)
    for name in FEATURES:
        changed = changed | features_differ(F.col(f"old_{name}"), F.col(f"new_{name}"))
    change = F.when(F.col("known").isNull(), "new").when(changed, "changed")
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("client_id", "date", "change", *[f"{state}_{name}" for state in ("old", "new") for name in FEATURES]))
