"""Daily runs from monthly snapshots give the rows of runs over all history."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from txfeatures.jobs.common import transactions
from txfeatures.plans.daily_features import client_daily_features
from txfeatures.plans.snapshots import daily_run_from_snapshot, features_since_snapshot, roll_snapshot, snapshot_months


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tx(spark, request):
    """The given rows; some of them, made so for the test, have no load time or are dated after it."""
    found = transactions(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))
    h = F.pmod(F.xxhash64("tx_id"), F.lit(40))
    loaded = F.when(h == 0, None).when(h == 1, F.lit("2023-02-01").cast("timestamp_ntz")).otherwise(F.col("loaded_at"))
    return found.withColumn("loaded_at", loaded).cache()


def test_runs_equal_those_over_all_history(spark, tx, tmp_path):
    snapshots, table = str(tmp_path / "snapshots"), str(tmp_path / "features")
    for day in ("2023-11-30", "2024-03-01", "2024-03-17", "2024-05-02"):
        assert_rows_equal(rows(daily_run_from_snapshot(tx, table, snapshots, day)), rows(client_daily_features(tx, day, day)))
    assert snapshot_months(spark, snapshots) == [dt.date(2023, 11, 1), dt.date(2024, 3, 1), dt.date(2024, 5, 1)]
    later = features_since_snapshot(tx, snapshots, dt.date(2024, 3, 1), "2024-04-20", "2024-05-10")
    assert_rows_equal(rows(later), rows(client_daily_features(tx, "2024-04-20", "2024-05-10")))


def test_snapshot_holds_few_rows_and_stopped_builds_are_repeated(spark, tx, tmp_path, monkeypatch):
    path = str(tmp_path / "snapshots")
    with monkeypatch.context() as patch:
        patch.setattr("txfeatures.plans.snapshots.type_totals", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            roll_snapshot(tx, path, "2024-02-14")
    assert snapshot_months(spark, path) == []
    assert roll_snapshot(tx, path, "2024-02-14") == dt.date(2024, 2, 1)
    tails = spark.read.parquet(f"{path}/tails")
    assert tails.groupBy("client_id").count().agg(F.max("count")).first()[0] == 30
    with pytest.raises(ValueError, match="cannot serve"):
        features_since_snapshot(tx, path, dt.date(2024, 2, 1), "2024-01-31", "2024-02-01")
