"""Distributed prefix sums over a total order, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from spokelake.operators.frames import join_null_safe
from spokelake.session import materialize

_RANGE, _CARRIED = "__range", "__carried"


def _sum_before(value: Column, by: Sequence[str], order: Sequence[str]) -> Column:
    return F.sum(value).over(
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` within each ``by`` group, sorted by ``order``.

    Rows are range-partitioned into roughly equal partitions, so a large group spans many tasks. The partitions are
    materialized to fix their boundaries, then summed independently. Only a partition's first group can start in an
    earlier partition, so there is at most one offset row per partition, and the offsets are broadcast.
    ``df`` is evaluated twice, once to sample the boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn(_RANGE, spark_partition_id()),
        "ranges",
    )
    subtotals = partitioned.groupBy(*by, _RANGE).agg(F.sum(value).alias(_CARRIED))
    offsets = subtotals.withColumn(
        _CARRIED, _sum_before(col(_CARRIED), by, [_RANGE])
    ).dropna(subset=[_CARRIED])
    prefix_sum = zeroifnull(col(_CARRIED)) + zeroifnull(
        _sum_before(value, [*by, _RANGE], order)
    )
    joined = join_null_safe(partitioned, broadcast(offsets), [*by, _RANGE], "left")
    return joined.withColumn(output_col, prefix_sum).drop(_RANGE, _CARRIED)


def with_prefix_count(
    df: DataFrame, output_col: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the count of preceding rows, like ``with_prefix_sum`` with a value of 1 but with one shuffle instead of two.

    The range partitions are sorted and materialized with consecutive ids, so each group needs only one offset per
    partition. The offsets are materialized too, so that they are broadcast only if they are small enough.
    """
    ordered = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    numbered = ordered.withColumns(
        {_RANGE: spark_partition_id(), output_col: monotonically_increasing_id()}
    )
    partitioned = materialize(numbered, "ranges")
    partition_stats = partitioned.groupBy(*by, _RANGE).agg(
        count("*").alias(_CARRIED), F.min(output_col).alias(output_col)
    )
    offset = zeroifnull(_sum_before(col(_CARRIED), by, [_RANGE])) - col(output_col)
    offsets = materialize(
        partition_stats.select(*by, _RANGE, offset.alias(_CARRIED)), "offsets"
    )
    joined = join_null_safe(partitioned, offsets, [*by, _RANGE])
    return joined.withColumn(output_col, col(output_col) + col(_CARRIED)).drop(
        _RANGE, _CARRIED
    )
