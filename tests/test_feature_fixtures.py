"""Feature values on small hand-built tables, including nulls, ties and reruns."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from txfeatures.operators.checks import EmptyInputError, MissingColumnsError, require_columns, require_non_empty
from txfeatures.operators.history import with_trailing_mean
from txfeatures.plans.daily_features import (
    calendar_daily_features,
    client_daily_features,
    point_in_time_daily_features,
    rolling_mean_days,
)
from txfeatures.plans.profiles import client_day_profile, client_history_profile
from txfeatures.plans.row_features import rolling_mean_rows
from txfeatures.plans.runs import backfill_run
from txfeatures.sources.parquet import normalize_event_times, prepare_transactions

SCHEMA = "tx_id long, client_id long, amount double, event_type string, event_time timestamp_ntz"


def ts(day: str, hour: int = 10, minute: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, minute=minute)


def make_tx(spark, rows):
    """rows: (client_id, amount, event_type, event_time); tx_id is the row's position."""
    data = [(i + 1, *r) for i, r in enumerate(rows)]
    return prepare_transactions(spark.createDataFrame(data, SCHEMA))


def collect(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def d(s):
    return dt.date.fromisoformat(s)


def test_three_day_backfill(spark):
    tx = make_tx(spark, [(1, 100.0, "transfer", ts("2025-01-01")), (1, 200.0, "transfer", ts("2025-01-02")),
                         (1, 300.0, "transfer", ts("2025-01-03")), (2, 50.0, "pos", ts("2025-01-03", 11))])
    got = client_daily_features(tx, "2025-01-01", "2025-01-03")
    assert_rows_equal(collect(got), [
        (1, d("2025-01-01"), 100.0, 100.0, 200.0), (1, d("2025-01-02"), 200.0, 150.0, 200.0),
        (1, d("2025-01-03"), 300.0, 200.0, 200.0), (2, d("2025-01-03"), 50.0, 50.0, 50.0)])


def test_empty_input_keeps_columns(spark):
    tx = prepare_transactions(spark.createDataFrame([], SCHEMA))
    got = client_daily_features(tx, "2025-01-01", "2025-01-01")
    assert got.columns == ["client_id", "date", "daily_mean_amount", "mean_amount_30d", "mean_amount_by_event"]
    assert got.count() == 0


def test_day_profile_lists(spark):
    tx = make_tx(spark, [(1, 10.0, "A", ts("2023-01-01", 0)), (1, 20.0, "A", ts("2023-01-01", 0)),
                         (2, 5.0, "B", ts("2023-01-01", 0))])
    got = client_day_profile(tx, "2023-01-01")
    assert_rows_equal(collect(got), [(1, d("2023-01-01"), 15.0, [15.0, 15.0]), (2, d("2023-01-01"), 5.0, [5.0])])


def test_history_profile_counts_rows_not_days(spark):
    tx = make_tx(spark, [(1, 10.0, "A", ts("2023-01-01")), (1, 20.0, "A", ts("2023-01-15")),
                         (1, 30.0, "A", ts("2023-02-01"))])
    assert_rows_equal(collect(client_history_profile(tx)), [(1, 20.0, [10.0, 15.0, 20.0])])


def test_rows_leave_the_frame(spark):
    start = dt.date(2025, 1, 1)
    tx = make_tx(spark, [(1, float(i + 1), "A", ts(str(start + dt.timedelta(days=i)))) for i in range(35)])
    got = {r["date"]: r for r in client_daily_features(tx, "2025-01-30", "2025-02-04").collect()}
    assert (got[d("2025-01-30")][2:]) == (30.0, 15.5, 18.0)
    assert (got[d("2025-01-31")][2:]) == (31.0, 16.5, 18.0)
    assert (got[d("2025-02-04")][2:]) == (35.0, 20.5, 18.0)


def test_later_rows_and_filter_position(spark):
    tx = make_tx(spark, [(1, 10.0, "A", ts("2025-01-01", 9)), (1, 20.0, "A", ts("2025-01-01", 10)),
                         (1, 90.0, "B", ts("2025-01-01", 11)), (1, 60.0, "A", ts("2025-01-02", 9))])
    assert collect(client_daily_features(tx, "2025-01-01", "2025-01-01"))[0][2:] == (40.0, 40.0, 50.0)
    assert collect(client_daily_features(tx, "2025-01-02", "2025-01-02"))[0][2:] == (60.0, 45.0, 30.0)


def test_nulls(spark):
    tx = make_tx(spark, [(1, 100.0, "A", None), (1, None, "A", ts("2025-01-01")),
                         (1, 20.0, None, ts("2025-01-02")), (None, 7.0, "A", ts("2025-01-01"))])
    got = collect(client_daily_features(tx, "2025-01-01", "2025-01-02"))
    assert_rows_equal(got, [(1, d("2025-01-01"), None, 100.0, 100.0), (1, d("2025-01-02"), 20.0, 60.0, 20.0),
                            (None, d("2025-01-01"), 7.0, 7.0, 7.0)])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ties_follow_tie_break_in_any_input_order(spark, seed):
    rows = [(i, 1, float(i), "A", ts("2025-01-01")) for i in range(1, 32)]
    random.Random(seed).shuffle(rows)
    tx = prepare_transactions(spark.createDataFrame(rows, SCHEMA).repartition(seed + 2))
    assert collect(client_daily_features(tx, "2025-01-01", "2025-01-01"))[0][2:] == (16.0, 16.5, 16.0)


def test_calendar_window_differs_from_rows(spark):
    tx = make_tx(spark, [(1, 10.0, "A", ts("2025-01-01")), (1, 20.0, "A", ts("2025-01-30")),
                         (1, 60.0, "A", ts("2025-01-31"))])
    cal = sorted(collect(rolling_mean_days(tx), ["date", "mean_amount_30d_calendar"]))
    assert [v for _, v in cal] == [10.0, 15.0, 40.0]
    rows = sorted(collect(rolling_mean_rows(tx), ["seq", "mean_amount_30d"]))
    assert [v for _, v in rows] == [10.0, 15.0, 30.0]
    full = collect(calendar_daily_features(tx, "2025-01-31", "2025-01-31"))
    assert full == [(1, d("2025-01-31"), 60.0, 40.0, 30.0)]


def test_list_keeps_null_elements(spark):
    tx = make_tx(spark, [(1, None, "A", ts("2025-01-01")), (1, 4.0, "A", ts("2025-01-02"))])
    assert collect(client_history_profile(tx)) == [(1, 4.0, [None, 4.0])]


def test_min_samples(spark):
    tx = make_tx(spark, [(1, None if i % 2 else float(i), "A", ts("2025-01-01", i)) for i in range(8)])
    got = sorted(collect(rolling_mean_rows(tx, min_samples=3), ["seq", "mean_amount_30d"]))
    assert [v is None for _, v in got] == [True] * 4 + [False] * 4


def test_point_in_time_ignores_later_rows(spark):
    base = [(1, 10.0, "A", ts("2025-01-01")), (1, 30.0, "B", ts("2025-01-02")), (2, 5.0, "A", ts("2025-01-02"))]
    later = [(1, 1000.0, "A", ts("2025-01-05")), (1, 7.0, "B", ts("2025-01-04"))]
    before = collect(point_in_time_daily_features(make_tx(spark, base), "2025-01-01", "2025-01-03"))
    after = collect(point_in_time_daily_features(make_tx(spark, base + later), "2025-01-01", "2025-01-03"))
    assert_rows_equal(after, before)
    assert_rows_equal(before, [(1, d("2025-01-01"), 10.0, 10.0, 10.0), (1, d("2025-01-02"), 30.0, 20.0, 30.0),
                               (2, d("2025-01-02"), 5.0, 5.0, 5.0)])


def test_reversed_range_gives_nothing(spark):
    tx = make_tx(spark, [(1, 10.0, "A", ts("2025-01-01"))])
    assert client_daily_features(tx, "2025-01-02", "2025-01-01").count() == 0


def test_input_without_record_ids_and_with_text_clients(spark, tmp_path):
    rows = [("C1", 4.0, "B", ts("2025-01-01")), ("C1", 2.0, "A", ts("2025-01-01")), ("C2", 5.0, "A", ts("2025-01-02")),
            (None, 7.0, None, ts("2025-01-02"))]
    tx = prepare_transactions(spark.createDataFrame(
        rows, "client_id string, amount double, event_type string, event_time timestamp_ntz"))
    stored = backfill_run(tx, str(tmp_path / "features"), "2025-01-01", "2025-01-02")
    assert dict(stored.dtypes)["client_id"] == "string"
    assert_rows_equal([tuple(r) for r in stored.collect()],
                      [("C1", d("2025-01-01"), 3.0, 3.0, 3.0), ("C2", d("2025-01-02"), 5.0, 5.0, 5.0),
                       (None, d("2025-01-02"), 7.0, 7.0, 7.0)])
    assert [r.mean_amount_30d for r in with_trailing_mean(tx).where("client_id = 'C1'").orderBy("seq").collect()] == [2.0, 3.0]


def test_missing_columns_are_all_named_in_order(spark):
    tx = spark.createDataFrame([], "client_id long, event_time timestamp_ntz, tx_id long")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(tx)
    assert err.value.missing == ["amount", "event_type"]
    assert "amount" in str(err.value) and str(err.value).index("amount") < str(err.value).index("event_type")


def test_column_names_are_case_sensitive(spark):
    tx = spark.createDataFrame([], "CLIENT_ID long, amount double, event_type string, event_time timestamp_ntz")
    with pytest.raises(MissingColumnsError) as err:
        prepare_transactions(tx)
    assert err.value.missing == ["client_id"]


def test_non_empty_check(spark):
    with pytest.raises(EmptyInputError, match="empty"):
        require_non_empty(spark.createDataFrame([], SCHEMA))
    all_null = spark.createDataFrame([(None, None, None, None, None)], SCHEMA)
    assert require_non_empty(all_null).count() == 1


def test_event_time_forms(spark):
    stored = spark.createDataFrame([(1, dt.datetime(2024, 2, 29, 23, 59, 59, 123456))], "tx_id long, event_time timestamp_ntz")
    micros = stored.select("tx_id", F.lit(1709251199123456).alias("event_time"))
    text = stored.select("tx_id", F.lit(" 2024-02-29T23:59:59.123456 ").alias("event_time"))
    for form in (stored, micros, text):
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        try:
            got = normalize_event_times(form).collect()[0]["event_time"]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
