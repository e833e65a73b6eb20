"""Daily features on random small tables equal a direct Python computation.

The tables mix null clients, times, amounts and types, repeated timestamps,
and one dominant client.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal
from txfeatures.plans.daily_features import client_daily_features
from txfeatures.sources.parquet import prepare_transactions

SCHEMA = "tx_id long, client_id long, amount double, event_type string, event_time timestamp_ntz"
BASE = dt.datetime(2025, 1, 1)
FIRST, LAST = dt.date(2025, 1, 3), dt.date(2025, 1, 6)


def _mean(values):
    present = [v for v in values if v is not None]
    return sum(present) / len(present) if present else None


def expected_features(rows, first, last, window=30):
    """Direct computation over (tx_id, client, amount, type, time) tuples."""
    by_client = defaultdict(list)
    for row in rows:
        by_client[row[1]].append(row)
    type_amounts = defaultdict(list)
    for row in rows:
        type_amounts[(row[1], row[3])].append(row[2])
    type_mean = {k: _mean(v) for k, v in type_amounts.items()}
    out = {}
    for client, hist in by_client.items():
        hist.sort(key=lambda r: (r[4] is not None, r[4] or BASE, r[0]))
        for i, row in enumerate(hist):
            if row[4] is None or not first <= row[4].date() <= last:
                continue
            r30 = _mean([r[2] for r in hist[max(0, i - window + 1):i + 1]])
            key = (client, row[4].date())
            cell = out.setdefault(key, {"amounts": [], "tms": []})
            cell["amounts"].append(row[2])
            cell["r30"] = r30
            cell["tms"].append(type_mean[(client, row[3])])
    return [(c, d, _mean(v["amounts"]), v["r30"], _mean(v["tms"])) for (c, d), v in out.items()]


row_strategy = st.tuples(
    st.one_of(st.none(), st.sampled_from([1, 1, 1, 1, 2, 3])),
    st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: c / 100)),
    st.one_of(st.none(), st.sampled_from(["A", "B", "a ", "C"])),
    st.one_of(st.none(), st.integers(0, 8 * 24).map(lambda h: BASE + dt.timedelta(hours=h))),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=120))
def test_daily_features_match_direct_computation(spark, raw):
    rows = [(i + 1, *r) for i, r in enumerate(raw)]
    tx = prepare_transactions(spark.createDataFrame(rows, SCHEMA))
    want = expected_features(rows, FIRST, LAST)
    got = [tuple(r) for r in client_daily_features(tx, FIRST, LAST).collect()]
    assert_rows_equal(got, want)
    some = [FIRST, LAST]
    got = [tuple(r) for r in client_daily_features(tx, FIRST, LAST, days=some).collect()]
    assert_rows_equal(got, [r for r in want if r[1] in some])
    got = [tuple(r) for r in client_daily_features(tx).collect()]
    assert_rows_equal(got, expected_features(rows, dt.date.min, dt.date.max))
