"""Monthly drift equals the largest distance between sorted values, and costs one computation of the features."""

from __future__ import annotations

import datetime as dt
import math
import random

from txfeatures.plans.drift import monthly_feature_drift
from txfeatures.schema import DAILY_FEATURES


def _distance(a, b):
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(a, x) - share(b, x)) for x in {*a, *b})


def test_drift_equals_direct_comparison_and_computes_features_once(spark):
    rng = random.Random(3)
    # Made up for the test: near, heavy and far apart values, zeros, negatives, infinity and NaN.
    draws = [lambda m: round(rng.gauss(100 + m / 10, 0.4), 3), lambda m: float(rng.choice([0, 0, -5, 7, 7 + m])),
             lambda m: rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 6 + m)]
    rows = [(i, dt.date(2024, m, 1 + i % 28), *[d(m) for d in draws]) for m in (1, 2, 3, 5) for i in range(150)]
    rows += [(900, dt.date(2024, 2, 3), None, math.nan, math.inf), (901, dt.date(2024, 3, 3), None, math.inf, 1.0)]
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    features = spark.createDataFrame(rows, DAILY_FEATURES).mapInArrow(count, DAILY_FEATURES)
    got = {(r.month, r.feature): r for r in monthly_feature_drift(features).collect()}
    assert seen.value == len(rows)
    assert len(got) == 12
    for k, name in enumerate(DAILY_FEATURES.names[2:], 2):
        # NaN counts as the greatest value, after infinity.
        of = {m: [(1, 0.0) if math.isnan(r[k]) else (0, round(r[k], 6)) for r in rows if r[1].month == m and r[k] is not None] for m in (1, 2, 3, 5)}
        for m in (1, 2, 3, 5):
            r = got[dt.date(2024, m, 1), name]
            assert r.feature_rows == sum(x[1].month == m for x in rows) and r.missing == r.feature_rows - len(of[m])
            if m - 1 in of:
                assert abs(r.drift - _distance(of[m - 1], of[m])) < 1e-9
            else:
                assert r.drift is None
