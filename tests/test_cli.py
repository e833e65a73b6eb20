"""The command line stores one day and a range."""

from __future__ import annotations

import os

from txfeatures.__main__ import main


def test_daily_and_backfill_commands(spark, small_dir, tmp_path, capsys):
    trx = os.path.join(small_dir, "trx.parquet")
    table = str(tmp_path / "features")
    assert main(["daily", "--input", trx, "--table", table, "--day", "2024-05-15"]) == 0
    assert main(["backfill", "--input", trx, "--table", table, "--first", "2024-05-16", "--last", "2024-05-17"]) == 0
    counts = [int(x) for x in capsys.readouterr().out.split()]
    assert len(counts) == 2 and all(c > 0 for c in counts)
    assert sorted(os.listdir(table))[-3:] == ["date=2024-05-15", "date=2024-05-16", "date=2024-05-17"]


def test_second_refresh_command_stores_nothing(spark, small_dir, tmp_path, capsys):
    paths = ["--input", os.path.join(small_dir, "trx.parquet"), "--table", str(tmp_path / "features"),
             "--runs", os.path.join(small_dir, "partition_runs.parquet"), "--log", str(tmp_path / "log"), "--as-of", "2024-07-01"]
    stored = []
    for _ in range(2):
        assert main(["refresh", *paths]) == 0
        stored.append((int(capsys.readouterr().out.split()[-1]), spark.read.parquet(str(tmp_path / "log")).count()))
    assert stored[0][0] > 0 and stored[1] == (0, stored[0][1])
