"""Histories cut into many ranges give exactly the result of one window per client."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from txfeatures.jobs.common import transactions
from txfeatures.operators.history import history_order, store_in_order, with_history_position, with_trailing_mean

COLS = ["client_id", "seq", "tx_id", "amount", "mean_amount_30d"]


@pytest.fixture(params=[7, 40])
def many_ranges(spark, request):
    """Ranges of few rows each, so that even small histories are cut often."""
    changed = {"spark.sql.shuffle.partitions": str(request.param),
               "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield request.param
    for k, v in before.items():
        spark.conf.set(k, v)


def _rows(df, cols=COLS):
    return [tuple(r) for r in df.select(*cols).collect()]


def _direct(tx, tie_break=("tx_id",), min_samples=1):
    w = Window.partitionBy("client_id").orderBy(*history_order(tie_break=tie_break))
    frame = w.rowsBetween(-29, 0)
    return (tx.withColumn("seq", F.row_number().over(w))
            .withColumn("mean_amount_30d", F.when(F.count("amount").over(frame) >= min_samples,
                                                  F.avg("amount").over(frame))))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cut_histories_equal_one_window(spark, folder, many_ranges):
    tx = transactions(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    for min_samples in (1, 5):
        assert_rows_equal(_rows(with_trailing_mean(tx, min_samples=min_samples)),
                          _rows(_direct(tx, min_samples=min_samples)))
    assert_rows_equal(_rows(with_history_position(tx), COLS[:3]), _rows(_direct(tx), COLS[:3]))


@pytest.mark.parametrize("tie_break", [("tx_id",), ("source_rank", "tx_id")])
def test_rows_at_one_instant_are_split_and_exact(spark, many_ranges, tie_break):
    base = dt.datetime(2024, 1, 1)
    # Made up for the test: client 1 has 600 rows at one instant, 150 with no time and a
    # few spread ones; client 2 and one without id are small. One tx_id is null.
    rows = [(i, 1, base + dt.timedelta(hours=5), float(i % 7)) for i in range(600)]
    rows += [(1_000 + i, 1, None, float(i % 3)) for i in range(150)]
    rows += [(2_000 + i, 1, base + dt.timedelta(days=i), None if i % 4 else 1.5) for i in range(30)]
    rows += [(None, 1, base + dt.timedelta(hours=5), 2.0)]
    rows += [(3_000 + i, 2, base + dt.timedelta(hours=i), 4.0) for i in range(20)]
    rows += [(4_000 + i, None, base + dt.timedelta(hours=i), 5.0 + i) for i in range(40)]
    tx = (spark.createDataFrame(rows, "tx_id long, client_id long, event_time timestamp_ntz, amount double")
          .withColumn("source_rank", F.lit(0)))
    assert_rows_equal(_rows(with_trailing_mean(tx, tie_break=tie_break)), _rows(_direct(tx, tie_break)))
    sizes = store_in_order(tx, "client_id", history_order(tie_break=tie_break)).groupBy("_h_range").count()
    assert sizes.agg(F.max("count")).first()[0] <= 3 * len(rows) / many_ranges + 1


def test_more_than_256_long_histories_are_all_cut(spark, many_ranges):
    # 300 made-up clients of 100 rows each.
    tx = (spark.range(30_000).select(F.col("id").alias("tx_id"), (F.col("id") % 300).alias("client_id"),
                                     (F.col("id") % 11).cast("double").alias("amount"))
          .withColumn("event_time", F.expr("timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, 0, tx_id)")))
    assert_rows_equal(_rows(with_trailing_mean(tx)), _rows(_direct(tx)))


def test_empty_input(spark):
    tx = spark.createDataFrame([], "tx_id long, client_id long, event_time timestamp_ntz, amount double")
    assert with_trailing_mean(tx).collect() == []
