"""Compare a stored feature table with what it should hold, from coarse to fine.

Both sides are first reduced to one digest per day and client bucket that does not depend on the order of rows. Only
buckets whose digests differ are compared row by row, so a sound table costs two aggregations and no join of its rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.keys import client_bucket
from txfeatures.plans.feature_changes import FEATURES, TOLERANCE, features_differ

BUCKETS = 256


def day_digests(rows: DataFrame, features: Sequence[str] = FEATURES, buckets: int = BUCKETS) -> DataFrame:
    """Per ``date`` and client ``bucket``: the number of rows and two order-independent sums over their hashes.

    Values are rounded to the tolerance first. Equal digests mean equal rows; different ones may still hold values
    that only fall on two sides of a rounding limit.
    """
    rounded = [F.round(F.col(f) / F.lit(TOLERANCE)) for f in features]
    h = F.xxhash64("client_id", "date", *rounded, *[F.col(f).isNull() for f in features])
    return (rows.select("date", client_bucket(F.col("client_id"), buckets).alias("bucket"), h.alias("h")).groupBy("date", "bucket")
            .agg(F.count(F.lit(1)).alias("rows"), F.bit_xor("h").alias("parity"),
                 F.sum(F.shiftrightunsigned("h", 32)).alias("total")))


def differing_buckets(stored: DataFrame, expected: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``date, bucket`` wherever the digests of both tables differ; a null date is a day of its own."""
    both = (day_digests(stored, buckets=buckets).withColumn("side", F.lit(1))
            .unionByName(day_digests(expected, buckets=buckets).withColumn("side", F.lit(2))))
    digest = F.struct("rows", "parity", "total")
    return (both.groupBy("date", "bucket").agg(F.count(F.lit(1)).alias("sides"), F.min(digest).alias("low"), F.max(digest).alias("high"))
            .where((F.col("sides") < 2) | (F.col("low") != F.col("high"))).select("date", "bucket"))


def verify_stored_days(stored: DataFrame, expected: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Every client-day on which ``stored`` departs from ``expected``: ``client_id, date, problem, stored_rows``.

    ``lost`` is expected and not stored, ``extra`` the reverse; ``doubled`` is stored more than once, and ``altered`` has a
    feature that differs (see ``features_differ``). ``expected`` has one row per client and day. Both tables are read
    twice, so store an expectation that is costly to compute first.

    The differing buckets go to every task, so that no row of a sound bucket is shuffled. There are at most ``buckets``
    of them for each day of the calendar, however many clients there are.
    """
    suspects = F.broadcast(differing_buckets(stored, expected, buckets)
                           .select(F.col("date").alias("_date"), F.col("bucket").alias("_bucket")))

    def suspect(rows: DataFrame, is_stored: bool) -> DataFrame:
        found = rows.join(suspects, rows["date"].eqNullSafe(F.col("_date"))
                          & (client_bucket(rows["client_id"], buckets) == F.col("_bucket")), "left_semi")
        return found.select("client_id", "date", F.lit(is_stored).alias("is_stored"), *FEATURES)

    # The two sides of a day come from different tasks, so aggregating before the shuffle would only take memory.
    of = lambda is_stored, value: F.when(F.col("is_stored") == is_stored, value)
    by_key = (suspect(stored, True).unionByName(suspect(expected, False)).repartition("client_id")
              .groupBy("client_id", "date")
              .agg(F.count(of(True, F.lit(1))).alias("stored_rows"), F.count(of(False, F.lit(1))).alias("due"),
                   *[F.max(of(True, F.col(f))).alias(f"is_{f}") for f in FEATURES],
                   *[F.max(of(False, F.col(f))).alias(f"should_{f}") for f in FEATURES]))
    differs = F.lit(False)
    for name in FEATURES:
        differs = differs | features_differ(F.col(f"is_{name}"), F.col(f"should_{name}"))
    problem = (F.when(F.col("due") == 0, "extra").when(F.col("stored_rows") == 0, "lost")
               .when(F.col("stored_rows") > 1, "doubled").when(differs, "altered"))
    return (by_key.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("client_id", "date", "problem", "stored_rows"))
