"""Merged client ids and the strength of features against direct computations on small rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from txfeatures.plans.client_merging import merge_client_ids, merged_daily_features
from txfeatures.plans.daily_features import client_daily_features
from txfeatures.plans.feature_strength import target_strength
from txfeatures.sources.parquet import prepare_transactions
from tests.support import assert_rows_equal


def people(notices):
    """Each id's whole group, by repeated merging of sets."""
    groups = {}
    for a, b in notices:
        if a is not None and b is not None:
            both = groups.get(a, {a}) | groups.get(b, {b})
            groups.update((i, both) for i in both)
    return groups


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, *range(40)]), dt.datetime(2024, 1, rng.randrange(1, 9), rng.randrange(3)),
             rng.choice([None, 1.0, 2.5, -4.0]), rng.choice("ab")) for i in range(900)]
    return prepare_transactions(spark.createDataFrame(
        rows, "tx_id long, client_id long, event_time timestamp_ntz, amount double, event_type string"))


NOTICES = {
    "chain, loop and copies": [(i + 1, i) for i in range(3, 20)] + [(30, 31), (31, 32), (32, 30), (30, 31), (5, 5), (7, None), (None, None)],
    "an id without transactions": [(100, 8), (39, 100)],
    "none": [],
}


@pytest.mark.parametrize("name", NOTICES)
def test_merged_histories_equal_a_direct_replacement(spark, history, name):
    notices = spark.createDataFrame(NOTICES[name], "a long, b long")
    groups = people(NOTICES[name])
    merged = merge_client_ids(history, notices)
    want = [(r.tx_id, min(groups.get(r.client_id, {r.client_id}), default=None) if r.client_id is not None else None,
             len(groups.get(r.client_id, {0}))) for r in history.collect()]
    assert_rows_equal([tuple(r) for r in merged.select("tx_id", "client_id", "merged_ids").collect()], want)
    got = merged_daily_features(history, notices)
    assert_rows_equal([tuple(r) for r in got.drop("merged_ids").collect()],
                      [tuple(r) for r in client_daily_features(merged.drop("merged_ids")).collect()])


def test_separation_equals_all_pairs_and_turns_with_the_targets(spark):
    rng = random.Random(5)
    months = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    values = lambda: [rng.choice([None, float("nan"), *map(float, range(-5, 6))]) for _ in range(3)]
    rows = [(m, rng.randrange(2) if m != months[1] else 1, *values()) for m in months for _ in range(150)]
    rows.append((dt.date(2024, 4, 1), 1, None, None, None))
    schema = "month date, target int, daily_mean_amount double, mean_amount_30d double, mean_amount_by_event double"
    want = []
    larger = lambda p, n: 0.5 if p == n or p != p and n != n else float(p != p or p > n)
    for month in sorted({r[0] for r in rows}):
        for k, feature in enumerate(["daily_mean_amount", "mean_amount_30d", "mean_amount_by_event"], 2):
            of = [(r[1], r[k]) for r in rows if r[0] == month]
            pos, neg = ([v for t, v in of if t == target and v is not None] for target in (1, 0))
            won = [larger(p, n) for p in pos for n in neg]
            want.append((month, feature, len(pos), len(neg), len(of) - len(pos) - len(neg), sum(won) / len(won) if won else None))
    got = target_strength(spark.createDataFrame(rows, schema)).collect()
    assert_rows_equal([tuple(r) for r in got], want)
    swapped = target_strength(spark.createDataFrame([(r[0], 1 - r[1], *r[2:]) for r in rows], schema)).collect()
    assert_rows_equal([(r.month, r.feature, r.separation) for r in swapped],
                      [(r.month, r.feature, None if r.separation is None else 1 - r.separation) for r in got])
