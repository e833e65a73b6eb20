"""Physical plans of the main job: pruned scans, crowded days cut before the shuffle, no Python."""

from __future__ import annotations

from txfeatures.jobs.common import transactions
from txfeatures.operators.topk import last_rows_per_key
from txfeatures.plans.daily_features import client_daily_features, end_of_day_rolling_means
from txfeatures.plans.feature_changes import changed_client_days
from txfeatures.plans.profiles import day_lists


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_daily_features_read_the_input_once_for_each_half(spark, small_dir, capsys):
    text = plan_text(client_daily_features(transactions(spark, small_dir), "2024-03-01", "2024-03-31"), capsys)
    assert "Python" not in text
    assert text.count("trx.parquet]") == 2
    assert "memo" not in text


def test_crowded_days_are_cut_before_the_shuffle(spark, small_dir, capsys):
    tx = transactions(spark, small_dir)
    text = plan_text(end_of_day_rolling_means(tx, first_day="2024-03-01", last_day="2024-03-31"), capsys)
    tree = text.split("\n\n")[0].splitlines()
    limits = [i for i, line in enumerate(tree) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(tree) if "Exchange" in line]
    assert len(limits) == 2 and len(exchanges) == 2
    assert limits[0] < exchanges[1] < limits[1]
    assert "Join" not in text


def operators(text: str) -> list[str]:
    """The lines of the operator tree."""
    return text.split("\n\n")[0].splitlines()


def test_both_halves_of_the_daily_features_meet_without_another_shuffle(spark, small_dir, capsys):
    tree = operators(plan_text(client_daily_features(transactions(spark, small_dir)), capsys))
    assert sum("Exchange" in line for line in tree) == 4


def test_halves_of_the_daily_features_are_aggregated_together(spark, small_dir, capsys):
    tree = operators(plan_text(client_daily_features(transactions(spark, small_dir)), capsys))
    assert sum("HashAggregate" in line for line in tree) == 4  # type sums and features, each in two steps


def test_old_and_new_features_are_compared_without_sorting(spark, small_dir, capsys):
    tree = operators(plan_text(changed_client_days(transactions(spark, small_dir), "2024-05-16"), capsys))
    assert not any("SortAggregate" in line for line in tree)


def test_last_rows_of_a_key_are_cut_before_their_only_shuffle(spark, small_dir, capsys):
    tree = operators(plan_text(last_rows_per_key(transactions(spark, small_dir), 30), capsys))
    assert sum("Exchange" in line for line in tree) == 1
    assert sum("WindowGroupLimit" in line for line in tree) == 2


def test_rows_of_a_day_are_brought_together_once_for_its_lists(spark, small_dir, capsys):
    rows = transactions(spark, small_dir).selectExpr("client_id", "date", "amount", "event_type", "tx_id seq", "amount mean_amount_30d")
    tree = operators(plan_text(day_lists(rows), capsys))
    assert sum("Exchange" in line for line in tree) == 1
