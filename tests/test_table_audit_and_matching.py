"""Audits of stored tables, and one-to-one matching of partner rows, on small built tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from txfeatures.plans.feed_matching import match_partner_rows
from txfeatures.plans.table_audit import differing_buckets, verify_stored_days
from txfeatures.schema import DAILY_FEATURES
from txfeatures.session import ensure_checkpoint_dir

DAY = dt.date(2024, 5, 1)


@pytest.fixture(scope="module")
def expected():
    return [(c, DAY + dt.timedelta(days=d), None if (c or 0) % 7 == 0 else c + d / 3, float(d), None)
            for c in [None, *range(1, 60)] for d in range(8)]


def table(spark, rows):
    return spark.createDataFrame(rows, DAILY_FEATURES)


def test_sound_table_has_no_differing_bucket(spark, expected):
    moved = [(c, d, a and a + 1e-12, b, e) for c, d, a, b, e in reversed(expected)]
    assert differing_buckets(table(spark, moved).repartition(5), table(spark, expected)).count() == 0
    assert verify_stored_days(table(spark, moved), table(spark, expected)).count() == 0


def test_each_fault_is_traced_to_its_day_and_client(spark, expected):
    stored = [r for r in expected if r[:2] != (3, DAY)]
    stored += [expected[4], expected[4], (9, None, 1.0, 1.0, 1.0), (None, DAY - dt.timedelta(days=1), None, None, None)]
    i = next(i for i, r in enumerate(stored) if r[:2] == (12, DAY))
    stored[i] = (12, DAY, stored[i][2] + 2e-6, 0.0, None)
    j = next(i for i, r in enumerate(stored) if r[:2] == (7, DAY))
    stored[j] = (7, DAY, 0.0, 0.0, None)
    k = next(i for i, r in enumerate(stored) if r[:2] == (13, DAY))
    stored[k] = (13, DAY, stored[k][2] + 9e-7, 0.0, None)  # within the tolerance
    assert differing_buckets(table(spark, stored), table(spark, expected)).count() <= 7
    got = [tuple(r) for r in verify_stored_days(table(spark, stored), table(spark, expected)).collect()]
    assert_rows_equal(got, [(3, DAY, "lost", 0), (*expected[4][:2], "doubled", 3), (9, None, "extra", 1),
                            (None, DAY - dt.timedelta(days=1), "extra", 1), (12, DAY, "altered", 1), (7, DAY, "altered", 1)])
    assert verify_stored_days(table(spark, []), table(spark, expected)).where("problem = 'lost'").count() == len(expected)


def test_an_audit_stores_nothing_and_shuffles_no_row_of_a_sound_bucket(spark, expected, capsys):
    stored_before = set(os.listdir(ensure_checkpoint_dir(spark).removeprefix("file:")))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be sent around
    try:
        audit = verify_stored_days(table(spark, expected[1:]), table(spark, expected))
        capsys.readouterr()
        audit.explain()
        assert capsys.readouterr().out.count("BroadcastHashJoin") == 2
        assert [tuple(r) for r in audit.collect()] == [(*expected[0][:2], "lost", 0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert set(os.listdir(ensure_checkpoint_dir(spark).removeprefix("file:"))) == stored_before


def closest_pairs(partner, core, seconds):
    """All possible pairs in order of distance, each taken if both its rows are free."""
    pairs = sorted((abs((p[3] - c[2]).total_seconds()), c[0], p[0], p[1], (p[3] - c[2]).total_seconds())
                   for p in partner for c in core if None not in (*p, *c) and p[2] == c[1] and p[4] == c[3]
                   and abs((p[3] - c[2]).total_seconds()) <= seconds)
    used, out = set(), {}
    for _, tx, file, line, offset in pairs:
        if tx not in used and (file, line) not in out:
            used.add(tx)
            out[file, line] = (tx, offset)
    return [(p[0], p[1], *out.get((p[0], p[1]), (None, None))) for p in partner]


@pytest.mark.parametrize("seed", range(3))
def test_matches_are_one_to_one_and_closest_first(spark, seed):
    rng, start = random.Random(seed), dt.datetime(1969, 12, 31, 22)
    moment = lambda: rng.choice([None, *[start + dt.timedelta(seconds=rng.choice([30, 600, 7]) * rng.randint(0, 40)) for _ in range(12)]])
    core = [(i, rng.choice([1, 1, 2, None]), moment(), rng.choice([5.0, 5.0, 7.5, None])) for i in range(150)]
    partner = [(rng.choice("ab"), i, rng.choice([1, 1, 2, None]), moment(), rng.choice([5.0, 7.5, None])) for i in range(150)]
    left = spark.createDataFrame(partner, "source_file string, line_no long, client_id long, event_time timestamp_ntz, amount double")
    right = spark.createDataFrame(core + core[:20], "tx_id long, client_id long, event_time timestamp_ntz, amount double")
    got = [tuple(r) for r in match_partner_rows(left, right).collect()]
    want = closest_pairs(partner, core, 600)
    assert sum(w[2] is not None for w in want) > 30
    assert_rows_equal(got, want)


def test_nothing_to_match(spark):
    left = spark.createDataFrame([("a", 1, 1, dt.datetime(2024, 1, 1), 2.0)],
                                 "source_file string, line_no long, client_id long, event_time timestamp_ntz, amount double")
    right = left.select(F.lit(1).alias("tx_id"), "client_id", "event_time", "amount")
    assert [tuple(r) for r in match_partner_rows(left, right.limit(0)).collect()] == [("a", 1, None, None)]
    assert match_partner_rows(left.limit(0), right).count() == 0
