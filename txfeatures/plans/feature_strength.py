"""How well each daily feature tells clients with an outcome from those without."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.operators.aggregates import join_null_safe
from txfeatures.operators.history import store_in_order
from txfeatures.plans.drift import DIGITS
from txfeatures.plans.lookup import features_as_of
from txfeatures.schema import FEATURE_COLUMNS


def target_strength(labelled: DataFrame) -> DataFrame:
    """Per month and feature: ``positives``, ``negatives`` and ``missing`` clients, and their ``separation``.

    ``labelled`` has ``month``, ``target`` (0 or 1) and the daily features. Separation is the share of pairs of a positive
    and a negative client in which the positive one has the larger value; equal values count one half. It is null
    without a pair. Swapping the targets turns ``s`` into ``1 - s``.

    No pair is formed. Clients are counted per value, and each value's positives meet the running number of negatives
    below it. The sorted values are cut into ranges, so no task has to hold a whole month.
    """
    names = FEATURE_COLUMNS[2:]
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.round(n, DIGITS).alias("value")) for n in names]))
    counts = (labelled.select("month", "target", pairs.alias("p"))
              .groupBy(F.struct("month", "p.feature").alias("of"), "p.value")
              .agg(F.count_if(F.col("target") == 1).alias("pos"), F.count_if(F.col("target") == 0).alias("neg"),
                   F.count(F.lit(1)).alias("n")))
    placed = store_in_order(counts, "of", [F.col("value").asc_nulls_first()])
    present = placed.where(F.col("value").isNotNull())
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(earlier(Window.partitionBy("of", "_h_range").orderBy("_h_id"))), F.lit(0))
    ranges = (present.withColumn("won", F.col("pos") * (below + F.col("neg") / 2)).groupBy("of", "_h_range")
              .agg(F.sum("won").alias("won"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    below = F.coalesce(F.sum("neg").over(earlier(Window.partitionBy("of").orderBy("_h_range"))), F.lit(0))
    won = (ranges.withColumn("won", F.col("won") + F.col("pos") * below).groupBy("of")
           .agg(F.sum("won").alias("won"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")))
    missing = placed.groupBy("of").agg(F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"))
    possible = F.col("positives").cast("double") * F.col("negatives")
    return (missing.join(won, "of", "left").na.fill(0, ["positives", "negatives"])
            .select("of.month", "of.feature", "positives", "negatives", "missing",
                    F.when(possible > 0, F.col("won") / possible).alias("separation")))


def feature_target_strength(tx: DataFrame, targets: DataFrame) -> DataFrame:
    """``target_strength`` of the latest daily features before each labelled month; repeated labels count once."""
    labels = targets.select("client_id", "month", "target").distinct()
    return target_strength(join_null_safe(labels, features_as_of(tx, labels), ["client_id", "month"]))
