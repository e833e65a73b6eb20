"""How far the distribution of each daily feature moves from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.operators.history import store_in_order
from txfeatures.schema import FEATURE_COLUMNS
from txfeatures.session import work_dir

# Means are compared after rounding, so that equal means count as equal.
DIGITS = 6


# Bins per unit of the logarithm: values of one bin lie within half a percent of each other.
BINS = 200


def value_bin(value: Column) -> Column:
    """A coarse whole number that never falls as ``value`` rises (NaN last)."""
    scaled = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BINS)
    return F.when(F.isnan(value), F.lit(2**62)).otherwise(scaled)


def bins_to_open(bins: DataFrame, sizes: DataFrame) -> DataFrame:
    """``month, feature, bin`` wherever the largest distance may lie inside a bin and not at its end.

    Within a bin the distance can go no further than if one month's values came first and then the other's.
    """
    shares = (both_months(bins).groupBy("month", "feature", "bin").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
              .join(F.broadcast(sizes), ["month", "feature"])
              .withColumn("up", F.col("now") / F.col("rows_now")).withColumn("down", F.col("before") / F.col("rows_before")))
    of = Window.partitionBy("month", "feature")
    end = F.sum(F.col("up") - F.col("down")).over(of.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
    start = F.col("end") - F.col("up") + F.col("down")
    reach = F.greatest(F.abs(start + F.col("up")), F.abs(start - F.col("down")))
    return (shares.withColumn("end", end).withColumn("far", F.max(F.abs("end")).over(of))
            .where(reach > F.col("far")).select("month", "feature", "bin"))


def both_months(counts: DataFrame) -> DataFrame:
    """Each count ``n`` twice: as ``now`` of its own month and as ``before`` of the month after."""
    zero = F.lit(0).cast("long")
    sides = F.array(F.struct("month", F.col("n").alias("now"), zero.alias("before")),
                    F.struct(F.add_months("month", 1).alias("month"), zero.alias("now"), F.col("n").alias("before")))
    return counts.withColumn("_side", F.explode(sides)).drop("month", "n").select("*", "_side.*").drop("_side")


def monthly_feature_drift(features: DataFrame) -> DataFrame:
    """Per month and feature: its rows, its nulls and the distance to the month before.

    The distance is the largest difference between both months' cumulative shares over all values
    (Kolmogorov-Smirnov). It is null when either month has no value.

    The features are usually a costly computation, so their rounded values are stored once below the checkpoint folder.
    Counts per bin of near values tell which bins can hold the largest difference. Those are compared value by value, and
    any other bin counts as one step. The running sums over a month's sorted steps are cut into ranges, as client
    histories are, so no task has to hold a whole month.
    """
    spark, names = features.sparkSession, FEATURE_COLUMNS[2:]
    path = work_dir(spark, "feature_values")
    rounded = features.select(F.trunc("date", "month").alias("month"), *[F.round(n, DIGITS).alias(n) for n in names])
    rounded.write.parquet(path)
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in names]))
    values = (spark.read.schema(rounded.schema).parquet(path).select("month", pairs.alias("p"))
              .select("month", "p.feature", "p.value", value_bin(F.col("p.value")).alias("bin")))
    # Bounded by months and bins; read several times.
    bins = values.groupBy("month", "feature", "bin").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    months = bins.groupBy("month", "feature").agg(
        F.sum("n").alias("feature_rows"), F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col("n"))), F.lit(0)).alias("missing"))
    filled = bins.where(F.col("bin").isNotNull())
    # Only months with values on both sides have a distance.
    sizes = (both_months(filled.drop("bin")).groupBy("month", "feature")
             .agg(F.sum("now").alias("rows_now"), F.sum("before").alias("rows_before")).where("rows_now > 0 and rows_before > 0"))
    inside = bins_to_open(filled, sizes).withColumn("_open", F.lit(True))
    steps = (both_months(values.where(F.col("bin").isNotNull()).withColumn("n", F.lit(1).cast("long")))
             .join(F.broadcast(inside), ["month", "feature", "bin"], "left")
             .groupBy("month", "feature", "bin", F.when(F.col("_open"), F.col("value")).alias("value"))
             .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
             .join(F.broadcast(sizes), ["month", "feature"])
             .select(F.struct("month", "feature").alias("of"), "bin", "value",
                     (F.col("now") / F.col("rows_now") - F.col("before") / F.col("rows_before")).alias("step")))
    placed = store_in_order(steps, "of", [F.col("bin").asc(), F.col("value").asc()])
    running = F.sum("step").over(Window.partitionBy("of", "_h_range").orderBy("_h_id").rowsBetween(Window.unboundedPreceding, 0))
    ranges = (placed.withColumn("at", running).groupBy("of", "_h_range")
              .agg(F.max("at").alias("high"), F.min("at").alias("low"), F.sum("step").alias("total")))
    start = F.coalesce(F.sum("total").over(Window.partitionBy("of").orderBy("_h_range")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    # Shares are sums of fractions; rounding makes equal distributions exactly 0.
    drift = (ranges.withColumn("start", start).groupBy("of")
             .agg(F.max(F.greatest(F.abs(F.col("start") + F.col("high")), F.abs(F.col("start") + F.col("low")))).alias("far"))
             .select("of.month", "of.feature", F.round("far", 12).alias("drift")))
    return months.join(drift, ["month", "feature"], "left").select("month", "feature", "feature_rows", "missing", "drift")
