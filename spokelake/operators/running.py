"""Compute the daily peak of a running total without sorting a whole day or key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct, zeroifnull

from spokelake.functions.calendar import day_of, slot_start

_SLOT_MINUTES = 10


def _merge_spans(
    spans: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's consecutive time spans, offsetting each span's peak by the net change of earlier spans."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peak = col("peak") + zeroifnull(
        F.sum(col("ups") - col("downs")).over(preceding_window)
    )
    return (
        spans.withColumn("peak", peak)
        .groupBy(*group_cols)
        .agg(
            F.min("first_at").alias("first_at"),
            F.sum("ups").alias("ups"),
            F.sum("downs").alias("downs"),
            F.max("peak").alias("peak"),
            min_by("peak_at", struct(-col("peak"), "peak_at")).alias("peak_at"),
        )
    )


def daily_peaks(events: DataFrame, key: str) -> DataFrame:
    """Compute the daily peak of a running count that resets to 0 each day.

    Each event increments the count at time ``at`` if ``is_up``, and decrements it otherwise. Returns one row per
    ``key`` and ``day`` with events: the first event time (``first_at``), the number of ``ups`` and ``downs``, the
    maximum count after any event (``peak``), and when it was first reached (``peak_at``). Simultaneous events are
    applied together. Timestamps are aggregated into slots of a few minutes and slots into days, so that no window
    partition holds more than one slot's timestamps.
    """
    event_time, is_up = col("at"), col("is_up")
    event_counts = events.groupBy(key, event_time).agg(
        count_if(is_up).alias("ups"), count_if(~is_up).alias("downs")
    )
    spans = event_counts.withColumns(
        {
            "first_at": event_time,
            "peak": col("ups") - col("downs"),
            "peak_at": event_time,
            "slot": slot_start(event_time, _SLOT_MINUTES),
        }
    )
    slots = _merge_spans(spans, ["slot", key], "at")
    return _merge_spans(slots.withColumn("day", day_of("slot")), [key, "day"], "slot")
