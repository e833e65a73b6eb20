"""Daily features looked up for many clients and dates at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.plans.daily_features import point_in_time_daily_features
from txfeatures.schema import FEATURE_COLUMNS


def features_as_of(tx: DataFrame, requests: DataFrame, *, on: str = "month") -> DataFrame:
    """Each requested client's latest daily features before the requested date.

    ``requests`` has ``client_id`` and the date column ``on``; repeated requests count once. Only transactions before
    that date count, so later data changes nothing. Their last day is the day of the features, and the features of
    that day that look backwards only are the ones asked for. Clients without earlier transactions get nulls.
    """
    asked = requests.select("client_id", F.col(on).alias("date")).distinct()
    until = asked.agg(F.max("date")).first()[0] or dt.date.today()
    clients = asked.select(F.col("client_id").alias("_asked")).distinct()
    known = tx.join(clients, tx["client_id"].eqNullSafe(clients["_asked"]), "left_semi")
    features = point_in_time_daily_features(known, None, until)
    values = FEATURE_COLUMNS[2:]
    rows = (features.select("client_id", "date", F.struct(F.col("date").alias("feature_date"), *values).alias("_found"))
            .unionByName(asked, allowMissingColumns=True))
    # A client has one row per active day and request here. Requests sort before the features of their own day.
    earlier = (Window.partitionBy("client_id").orderBy("date", F.col("_found").isNotNull())
               .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_last", F.last("_found", ignorenulls=True).over(earlier))
            .where(F.col("_found").isNull())
            .select("client_id", F.col("date").alias(on), "_last.feature_date",
                    F.datediff("date", "_last.feature_date").alias("age_days"), *[f"_last.{v}" for v in values]))
