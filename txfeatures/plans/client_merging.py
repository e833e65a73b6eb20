"""Join the histories of client ids that turn out to be one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.operators.components import smallest_reachable
from txfeatures.plans.daily_features import client_daily_features
from txfeatures.schema import FEATURE_COLUMNS


def merge_client_ids(tx: DataFrame, notices: DataFrame) -> DataFrame:
    """``tx`` with each person's smallest id in place of all its ids, and ``merged_ids``, the number of ids it had.

    A notice (``a``, ``b``) says that two ids are one person. Notices add up over any number of steps; their order,
    direction and repetition do not matter, and one with a null id says nothing. Clients in no notice, the null
    client among them, keep their id and have one.
    """
    people = smallest_reachable(notices)
    sizes = people.groupBy("component").agg(F.count("*").alias("_ids"))
    people = people.join(sizes, "component").select(F.col("node").alias("_node"), F.col("component").alias("_person"), "_ids")
    return (tx.join(people, tx["client_id"] == people["_node"], "left")
            .withColumn("client_id", F.coalesce("_person", "client_id"))
            .withColumn("merged_ids", F.coalesce("_ids", F.lit(1).cast("long")))
            .select(*tx.columns, "merged_ids"))


def merged_daily_features(tx: DataFrame, notices: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """The daily client features after ``merge_client_ids``, with ``merged_ids`` beside each person's id."""
    merged = merge_client_ids(tx, notices)
    features = client_daily_features(merged, first_day, last_day, keys=("client_id", "merged_ids"))
    return features.select("client_id", "date", "merged_ids", *FEATURE_COLUMNS[2:])
