"""Exact quantiles for groups of any size. Spark's built-in ``percentile`` would collect a whole group in one task.

Each input row holds a ``value`` and its frequency, ``copies``. The result has one row per group, with the value
count ``n`` and a column for each named quantile. Quantile p is the value at position p * (n - 1) of the sorted
values, with linear interpolation. The bucketing function must be monotonically non-decreasing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, ln, when

from spokelake.operators.frames import join_null_safe
from spokelake.session import materialize_with_metrics

Bucketing = Callable[[Column], Column]


def duration_bucket(seconds: Column) -> Column:
    """Assign durations to log-scale buckets 1% wide. Fewer than 4,000 cover a microsecond to two centuries."""
    return floor(ln(seconds) * 100)


def degree_bucket(degrees: Column) -> Column:
    """Assign coordinates to buckets about a metre wide."""
    return floor(degrees * 100_000)


def large_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    bucket_fn: Bucketing,
) -> DataFrame:
    """Compute quantiles by locating their positions in a histogram and sorting only the buckets that contain them."""
    counts = df.groupBy(*keys, "value").agg(
        F.sum("copies").alias("copies"), bucket_fn(col("value")).alias("bucket")
    )
    group_window = Window.partitionBy(*keys).orderBy("bucket")
    histogram = (
        counts.groupBy(*keys, "bucket")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "below": _exclusive_prefix_sum("size", group_window),
                "n": _partition_total("size", group_window),
            }
        )
    )
    bucket_filters = (
        (ceil(position) >= col("below"))
        & (floor(position) < col("below") + col("size"))
        for position in map(_position, quantiles.values())
    )
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("value")
    ranked = join_null_safe(
        counts, histogram.filter(reduce(or_, bucket_filters)), [*keys, "bucket"]
    )
    return _select_quantiles(
        ranked.withColumn(
            "below", col("below") + _exclusive_prefix_sum("copies", bucket_window)
        ),
        keys,
        quantiles,
    )


def many_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    bucket_fn: Bucketing,
    sortable_rows: int = 250_000,
) -> DataFrame:
    """Compute quantiles by sorting groups of up to ``sortable_rows`` rows; larger ones use ``large_group_quantiles``.

    ``df`` is read more than once, so it should come from a materialized table.
    """

    def compute_by_sorting(groups_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("value")
        ranked = groups_df.withColumns(
            {
                "below": _exclusive_prefix_sum("copies", window),
                "n": _partition_total("copies", window),
            }
        )
        return _select_quantiles(ranked, keys, quantiles)

    group_sizes = df.groupBy(*keys).count()
    large_keys, metrics = materialize_with_metrics(
        group_sizes.filter(col("count") > sortable_rows),
        "large-groups",
        groups=count("*"),
    )
    if not metrics["groups"]:
        return compute_by_sorting(df)
    large_groups, small_groups = (
        join_null_safe(df, large_keys, keys, how) for how in ("semi", "anti")
    )
    return compute_by_sorting(small_groups).unionByName(
        large_group_quantiles(large_groups, keys, quantiles, bucket_fn)
    )


def _select_quantiles(
    ranked: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from rows annotated with their group size ``n`` and count of preceding values ``below``."""

    def get_value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, col("value")))

    def interpolate(position: Column) -> Column:
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return low + (high - low) * (position - floor(position))

    return ranked.groupBy(*keys, "n").agg(
        *(interpolate(_position(p)).alias(name) for name, p in quantiles.items())
    )


def _position(quantile: float) -> Column:
    return (col("n") - 1) * quantile


def _partition_total(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )
