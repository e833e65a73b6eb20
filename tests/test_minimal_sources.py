"""Sources without load times are refreshed by their files; folds with different column types load as one table."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.support import assert_rows_equal
from txfeatures.__main__ import main
from txfeatures.plans.daily_features import client_daily_features
from txfeatures.plans.runs import incremental_refresh
from txfeatures.schema import DAILY_FEATURES
from txfeatures.sources.parquet import load_transactions, read_feature_table

COLUMNS = "client_id long, amount double, event_type string, event_time timestamp_ntz"
JAN = dt.datetime(2024, 1, 1, 9)


def rows(df):
    return [tuple(r) for r in df.collect()]


def deliver(spark, folder, *found):
    (spark.createDataFrame([(c, a, "fee", JAN + dt.timedelta(days=d)) for c, a, d in found], COLUMNS)
     .coalesce(1).write.mode("append").parquet(folder))


def test_late_file_makes_its_days_stale(spark, tmp_path):
    source, table, log = (str(tmp_path / name) for name in ("source", "table", "log"))
    refresh = lambda as_of="2024-01-08": incremental_refresh(load_transactions(spark, source, files=True), None, table, log, as_of)
    days = lambda df: sorted({r.date.day for r in df.collect()})
    deliver(spark, source, (1, 1.0, 0), (1, 3.0, 1), (2, 5.0, 2), (2, 7.0, 9))
    assert days(refresh()) == [1, 2, 3]
    assert refresh().count() == 0
    before = rows(read_feature_table(spark, table).where("date = '2024-01-01'"))
    deliver(spark, source, (2, 9.0, 1), (3, None, 4))
    assert days(refresh()) == [2, 5]
    assert refresh().count() == 0
    assert rows(read_feature_table(spark, table).where("date = '2024-01-01'")) == before
    now = client_daily_features(load_transactions(spark, source), "2024-01-02", "2024-01-02")
    assert_rows_equal(rows(read_feature_table(spark, table).where("date = '2024-01-02'")), rows(now))
    assert days(refresh("2024-02-01")) == [10]


def test_run_stopped_after_noting_its_files_is_made_up_for(spark, tmp_path, monkeypatch):
    source, table, log = (str(tmp_path / name) for name in ("source", "table", "log"))
    deliver(spark, source, (1, 1.0, 0))
    tx = load_transactions(spark, source, files=True)
    with monkeypatch.context() as patch:
        patch.setattr("txfeatures.plans.runs.store_days", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental_refresh(tx, None, table, log, "2024-02-01")
    assert incremental_refresh(tx, None, table, log, "2024-02-01").count() == 1


def test_refresh_command_on_four_columns(spark, tmp_path, capsys):
    deliver(spark, str(tmp_path / "source"), (1, 1.0, 0), (2, 2.0, 0))
    args = ["refresh", "--input", str(tmp_path / "source"), "--table", str(tmp_path / "table"), "--log", str(tmp_path / "log"),
            "--as-of", "2024-02-01"]
    counts = []
    for _ in range(2):
        assert main(args) == 0
        counts.append(int(capsys.readouterr().out.split()[-1]))
    assert counts == [2, 0]


def write_fold(spark, path, row, schema):
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(path))


def test_folds_of_different_types(spark, tmp_path):
    write_fold(spark, tmp_path / "fold=0", (1, 1.5, "a", JAN, 7), f"{COLUMNS}, mcc int")
    write_fold(spark, tmp_path / "fold=1", ("2", 2, "b", 1_704_100_000_000_001, 2**31 - 1), "client_id string, amount int, event_type string, event_time long, mcc long")
    write_fold(spark, tmp_path / "fold=1", (None, 4.0, None, None), COLUMNS)
    write_fold(spark, tmp_path / "fold=2" / "deep" / "er", ("9007199254740993", 0.0, "c", "2024-01-01T09:00:00"),
               "client_id string, amount double, event_type string, event_time string")
    got = load_transactions(spark, str(tmp_path), folds=True)
    assert dict(got.dtypes) == {"client_id": "bigint", "amount": "double", "event_type": "string",
                                "event_time": "timestamp_ntz", "mcc": "int", "date": "date"}
    late = dt.datetime(2024, 1, 1, 9, 6, 40, 1)
    assert_rows_equal(rows(got.select("client_id", "amount", "event_type", "event_time", "mcc")),
                      [(1, 1.5, "a", JAN, 7), (2, 2.0, "b", late, 2**31 - 1), (None, 4.0, None, None, None),
                       (9007199254740993, 0.0, "c", JAN, None)])
    assert client_daily_features(got, "2024-01-01", "2024-01-01").schema == DAILY_FEATURES


@pytest.mark.parametrize("client_id, mcc", [("12a", 1), ("1.5", 1), ("99999999999999999999", 1), ("3", 2**31)])
def test_value_that_does_not_fit_names_its_file(spark, tmp_path, client_id, mcc):
    write_fold(spark, tmp_path / "fold=0", (1, 1.5, "a", JAN, 7), f"{COLUMNS}, mcc int")
    write_fold(spark, tmp_path / "fold=1", (client_id, 2.0, "b", JAN, mcc),
               "client_id string, amount double, event_type string, event_time timestamp_ntz, mcc long")
    with pytest.raises(Exception, match=r"cannot be read as \w+: .* in .*fold=1/part-"):
        load_transactions(spark, str(tmp_path), folds=True).collect()
