"""Aggregate expressions shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, min_by, struct, when

from spokelake.functions.values import normalize_category
from spokelake.schemas import RIDER_TYPES


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null mode from distinct values and their counts, breaking ties by smallest value."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    ).alias(value_col)


def rides_by_rider_type() -> list[Column]:
    """Return the ``member_rides`` and ``casual_rides`` count expressions."""
    return [
        count_if(normalize_category("member_casual") == rider).alias(f"{rider}_rides")
        for rider in RIDER_TYPES
    ]
