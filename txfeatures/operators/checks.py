"""Input checks: required columns, non-empty input, days without data."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from txfeatures.operators.filters import date_spine, filter_date_range

REQUIRED_COLUMNS: tuple[str, ...] = ("client_id", "amount", "event_type", "event_time")


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs; ``missing`` lists them in required order."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__(f"Missing required columns: {missing}")


class EmptyInputError(ValueError):
    """The input table has no rows."""


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail with every missing column name (case-sensitive, in ``required`` order).

    Only the schema is inspected, so no Spark job runs. Types, nulls and extra
    columns are not checked. Returns ``df`` unchanged.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df


def require_non_empty(df: DataFrame) -> DataFrame:
    """Fail when ``df`` has no rows; otherwise return it unchanged.

    ``isEmpty`` stops at the first row found, so the check never counts the table.
    """
    if df.isEmpty():
        raise EmptyInputError("Loaded dataset is empty: the transaction input has no rows")
    return df


def empty_days(tx: DataFrame, first_day, last_day) -> DataFrame:
    """Calendar days in ``[first_day, last_day]`` on which no row has its event time."""
    spine = date_spine(tx.sparkSession, first_day, last_day)
    active = filter_date_range(tx, first_day, last_day).select("date").distinct()
    return spine.join(active, "date", "left_anti")
