"""Features as stored and changed client-days on small tables, against recomputation day by day."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from txfeatures.plans.as_stored import features_as_stored
from txfeatures.plans.daily_features import client_daily_features
from txfeatures.plans.feature_changes import FEATURES, changed_client_days
from txfeatures.schema import RUN_LOG
from txfeatures.sources.parquet import prepare_transactions

SCHEMA = ("tx_id long, client_id long, event_time timestamp_ntz, amount double, event_type string, "
          "loaded_at timestamp_ntz")
START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def tx(spark):
    """Made-up rows of 20 days, a third of them late; client 1 holds most, with crowded instants."""
    rng, rows = random.Random(11), []
    for i in range(1500):
        event = None if rng.random() < 0.03 else START + dt.timedelta(hours=rng.choice([7, rng.randint(0, 480)]))
        late = rng.choice([0, 0, rng.randint(0, 12)])
        loaded = None if rng.random() < 0.02 else (event or START) + dt.timedelta(days=1 + late, seconds=rng.randint(0, 9))
        rows.append((i, rng.choice([1, 1, 1, 1, 2, 3, None]), event, rng.choice([None, *map(float, range(9))]),
                     rng.choice(["a", "b", None]), loaded))
    return prepare_transactions(spark.createDataFrame(rows + rows[:40], SCHEMA)).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_each_day_is_rebuilt_from_what_its_run_saw(spark, tx):
    day = lambda n: START.date() + dt.timedelta(days=n)
    at = lambda n, hour=3: START + dt.timedelta(days=n, hours=hour)
    runs = [(n, day(n), "SUCCESS", "daily", at(n + 1), at(n + 1, 4)) for n in range(18) if n != 5]
    runs += [(100, day(n), "SUCCESS", "backfill", at(15), at(15, 9)) for n in (2, 3, 4)]  # later than the daily runs
    runs += [(101, day(7), "FAILURE", "daily", at(19), at(19)), (102, day(9), "SUCCESS", "daily", at(19), None)]
    got = features_as_stored(tx, spark.createDataFrame(runs, RUN_LOG))
    want = []
    for n in (0, 1, 2, 4, 7, 9, 16):
        run, start = (100, at(15)) if n in (2, 3, 4) else (n, at(n + 1))
        seen = tx.where(F.col("loaded_at") < F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
        want += rows(client_daily_features(seen, day(n), day(n)).select("client_id", "date", F.lit(run).alias("run_id"), *FEATURES))
    assert_rows_equal([r for r in rows(got) if r[1] in {w[1] for w in want}], want)
    assert got.where(F.col("date") == day(5)).count() == 0
    assert features_as_stored(tx, spark.createDataFrame([], RUN_LOG)).count() == 0


def test_changes_equal_the_difference_of_two_computations(tx):
    load_day = dt.date(2024, 1, 9)
    upto = lambda day: {(r[0], r[1]): r[2:] for r in rows(client_daily_features(
        tx.where(F.col("loaded_at") < F.lit(f"{day} 00:00:00").cast("timestamp_ntz"))))}
    before, after = upto(load_day), upto(load_day + dt.timedelta(days=1))
    apart = lambda a, b: any((x is None) != (y is None) or x is not None and abs(x - y) > 1e-6 for x, y in zip(a, b))
    none = (None,) * 3
    want = [(*key, "changed" if key in before else "new", *before.get(key, none), *new) for key, new in after.items()
            if key not in before or apart(before[key], new)]
    assert len({w[2] for w in want}) == 2
    assert_rows_equal(rows(changed_client_days(tx, load_day)), want)
    assert changed_client_days(tx, "2025-01-01").count() == 0
