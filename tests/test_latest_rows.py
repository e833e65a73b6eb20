"""Daily features from the last rows of each day equal those of one window per client, hot clients and ties included."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from txfeatures.jobs.common import transactions
from txfeatures.operators.history import history_order
from txfeatures.plans.daily_features import client_daily_features, end_of_day_rolling_means, latest_rows
from txfeatures.sources.parquet import prepare_transactions


def _direct(tx, rows=30):
    """Trailing means over whole histories, then the last row of each day."""
    order = Window.partitionBy("client_id").orderBy(*history_order())
    placed = tx.withColumn("seq", F.row_number().over(order))
    frame = Window.partitionBy("client_id").orderBy("seq").rowsBetween(1 - rows, 0)
    return (placed.withColumn("m", F.avg("amount").over(frame)).where("date is not null")
            .groupBy("client_id", "date").agg(F.max_by("m", "seq").alias("m")))


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tables(spark, folder):
    tx = transactions(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    assert_rows_equal(_rows(end_of_day_rolling_means(tx)), _rows(_direct(tx)))
    got = end_of_day_rolling_means(tx, first_day="2024-03-01", last_day="2024-03-31")
    assert_rows_equal(_rows(got), _rows(_direct(tx).where("date between '2024-03-01' and '2024-03-31'")))


@pytest.mark.parametrize("window_rows", [1, 7, 30])
def test_hot_client_with_crowded_instants(spark, window_rows):
    base = dt.datetime(2024, 1, 1)
    # Made up for the test: client 1 has crowded instants, exact copies, rows without a time and empty stretches.
    rows = [(i // 2, 1, base + dt.timedelta(hours=5), float(i // 2 % 7), "a") for i in range(900)]
    rows += [(1_000 + i, 1, None, float(i % 3), "b") for i in range(150)]
    rows += [(2_000 + i, 1, base + dt.timedelta(days=i // 3), None if i % 4 else 1.5, "a") for i in range(90)]
    rows += [(3_000 + i, 2, base + dt.timedelta(days=9 * i), 4.0 + i, None) for i in range(20)]
    rows += [(4_000 + i, None, base + dt.timedelta(hours=i), 5.0 + i, "a") for i in range(40)]
    tx = prepare_transactions(spark.createDataFrame(
        rows, "tx_id long, client_id long, event_time timestamp_ntz, amount double, event_type string").repartition(7))
    assert_rows_equal(_rows(end_of_day_rolling_means(tx, window_rows=window_rows)), _rows(_direct(tx, window_rows)))
    got = end_of_day_rolling_means(tx, first_day="2024-01-20", last_day="2024-02-10", window_rows=window_rows)
    want = _direct(tx, window_rows).where("date between '2024-01-20' and '2024-02-10'")
    assert_rows_equal(_rows(got), _rows(want))
    kept = latest_rows(tx, window_rows, first_day="2024-01-20")
    assert kept.where("client_id = 1 and date is null").count() == window_rows


def test_reversed_range_and_single_days(spark, small_dir):
    tx = transactions(spark, small_dir)
    assert client_daily_features(tx, "2024-03-02", "2024-03-01").count() == 0
    days = [dt.date(2024, 3, 2), dt.date(2024, 3, 20)]
    whole = client_daily_features(tx, "2024-03-01", "2024-03-31")
    assert_rows_equal(_rows(client_daily_features(tx, "2024-03-01", "2024-03-31", days=days)),
                      _rows(whole.where(F.col("date").isin(days))))
