"""Stored tables: reruns replace only their days, reads keep the declared schema."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from txfeatures.jobs.common import raw_table, transactions
from txfeatures.plans import runs
from txfeatures.plans.daily_features import client_daily_features
from txfeatures.plans.profiles import store_day_profiles
from txfeatures.plans.run_log import latest_partition_state, refresh_plan
from txfeatures.schema import DAILY_FEATURES, FEATURE_COLUMNS, RUN_LOG
from txfeatures.sinks.tables import write_daily_partitions, write_feature_table
from txfeatures.sources.parquet import (
    load_transactions,
    prepare_transactions,
    read_feature_table,
    scan_parquet_folds,
)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_reruns_replace_only_their_days(spark, small_dir, tmp_path):
    tx = transactions(spark, small_dir)
    path = str(tmp_path / "features")
    write_daily_partitions(client_daily_features(tx, "2024-03-01", "2024-03-02"), path)
    first_day = rows(read_feature_table(spark, path).where(F.col("date") == dt.date(2024, 3, 1)))
    fewer = tx.where(F.col("client_id").isNull() | (F.pmod("client_id", F.lit(2)) != 0))
    write_daily_partitions(client_daily_features(fewer, "2024-03-02", "2024-03-02"), path)
    write_daily_partitions(spark.createDataFrame([], DAILY_FEATURES), path)
    stored = read_feature_table(spark, path)
    assert_rows_equal(rows(stored.where(F.col("date") == dt.date(2024, 3, 1))), first_day)
    assert_rows_equal(rows(stored.where(F.col("date") == dt.date(2024, 3, 2))),
                      rows(client_daily_features(fewer, "2024-03-02", "2024-03-02")))
    assert sorted(n for n in os.listdir(path) if n.startswith("date=")) == ["date=2024-03-01", "date=2024-03-02"]


def test_daily_run_is_repeatable_and_backfill_is_union_of_days(spark, small_dir, tmp_path):
    tx = transactions(spark, small_dir)
    table = str(tmp_path / "features")
    once = rows(runs.daily_run(tx, table, "2024-05-15"))
    again = rows(runs.daily_run(tx, table, "2024-05-15"))
    assert_rows_equal(again, once)
    days = [rows(runs.daily_run(tx, table, f"2024-05-{d:02d}")) for d in (16, 17, 18)]
    back = rows(runs.backfill_run(tx, str(tmp_path / "backfill"), "2024-05-15", "2024-05-18"))
    assert_rows_equal(back, once + [r for day in days for r in day])
    assert_rows_equal(rows(read_feature_table(spark, table)), back)


def test_day_without_rows_leaves_stored_day(spark, small_dir, tmp_path):
    tx = transactions(spark, small_dir)
    table = str(tmp_path / "features")
    stored = rows(runs.daily_run(tx, table, "2024-05-15"))
    emptied = tx.where(F.col("event_time") < F.lit("2024-05-15").cast("timestamp_ntz"))
    assert runs.daily_run(emptied, table, "2024-05-15").count() == 0
    assert_rows_equal(rows(read_feature_table(spark, table)), stored)


def test_bucketed_backfill_equals_one_pass(spark, small_dir, tmp_path):
    tx = transactions(spark, small_dir)
    got = rows(runs.bucketed_backfill(tx, str(tmp_path / "b"), "2024-01-01", "2024-02-15", 10))
    assert_rows_equal(got, rows(client_daily_features(tx, "2024-01-01", "2024-02-15")))


def test_incremental_refresh_second_call_writes_nothing(spark, small_dir, tmp_path):
    tx = transactions(spark, small_dir)
    log = str(tmp_path / "log")
    table = str(tmp_path / "features")
    given = raw_table(spark, small_dir, "partition_runs")
    first = runs.incremental_refresh(tx, given, table, log, "2024-07-01")
    assert first.count() > 0
    updated = given.unionByName(spark.read.parquet(log))
    assert runs.incremental_refresh(tx, updated, table, log, "2024-07-01").count() == 0


def test_read_back_missing_or_empty_table(spark, tmp_path):
    never = read_feature_table(spark, str(tmp_path / "never"))
    assert never.columns == FEATURE_COLUMNS and never.count() == 0
    path = write_feature_table(spark.createDataFrame([], DAILY_FEATURES), str(tmp_path), "empty")
    empty = read_feature_table(spark, path)
    assert empty.columns == FEATURE_COLUMNS and empty.count() == 0


def test_fold_scan_reads_every_depth(spark, tmp_path):
    one = spark.createDataFrame([(1, 1, dt.datetime(2025, 1, 1), 1.0, "A")],
                                "tx_id long, client_id long, event_time timestamp_ntz, amount double, event_type string")
    for i, sub in enumerate(["fold=0", "fold=0/x", "fold=1/x/y"]):
        one.withColumn("tx_id", F.lit(i)).write.parquet(str(tmp_path / sub / f"part{i}"))
    (tmp_path / "fold=1" / "notes.txt").write_text("not data")
    assert scan_parquet_folds(spark, str(tmp_path)).count() == 3
    assert load_transactions(spark, str(tmp_path), folds=True).columns[-1] == "date"


def test_success_without_finish_time_is_stored_not_missing(spark):
    day = dt.date(2024, 1, 5)
    log = spark.createDataFrame([(1, day, "SUCCESS", "daily", dt.datetime(2024, 1, 6, 1), None),
                                 (2, day, "FAILURE", "daily", dt.datetime(2024, 1, 6, 0), dt.datetime(2024, 1, 6, 0, 5))],
                                RUN_LOG)
    tx = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 5, 9), 1.0, "A", dt.datetime(2024, 3, 1))],
                               "tx_id long, client_id long, event_time timestamp_ntz, amount double, "
                               "event_type string, loaded_at timestamp_ntz")
    assert refresh_plan(prepare_transactions(tx), log, "2024-07-01").count() == 0
    state = latest_partition_state(log).collect()[0]
    assert (state["latest_run_id"], state["last_success_run_id"], state["last_success_at"]) == (1, 1, None)


def test_day_profile_range_reports_empty_days(spark, small_dir, tmp_path):
    tx = transactions(spark, small_dir)
    stored, missing = store_day_profiles(tx, str(tmp_path / "profiles"), "2022-12-30", "2023-01-03")
    assert missing == [dt.date(2022, 12, 30), dt.date(2022, 12, 31)]
    assert {r["date"] for r in stored.select("date").distinct().collect()} == {dt.date(2023, 1, 1), dt.date(2023, 1, 2)}
