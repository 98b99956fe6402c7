"""Helpers for creating, combining and joining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES = 64 << 20
_MAX_IN_LIST_VALUES = 1000
_BYTES_PER_HASH = 32


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like ``withColumns``, while blocking pushdown of later filters on them.

    The optimizer pushes a filter below a projection by inlining the projected expressions, so a parsed
    value would be parsed again for every reference. It cannot push such a filter below a generator, and
    a single-row generator adds negligible overhead.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns), inline(array(computed))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_join_hint(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the build side is small, otherwise a shuffle hash join. Neither sorts the other side."""
    return rows.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "shuffle_hash")


def prefilter_by_hash(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], n_lookup_rows: int
) -> DataFrame:
    """Prefilter ``rows`` to a superset of those matching ``lookup`` on ``join_keys``, without a shuffle.

    If the lookup hashes fit in a broadcast, only hash collisions cause false positives. Otherwise all rows are kept.
    """
    if n_lookup_rows * _BYTES_PER_HASH > BROADCAST_BYTES:
        return rows
    hashes = broadcast(lookup.select(xxhash64(*join_keys).alias("partner_hash")))
    return rows.join(hashes, xxhash64(*join_keys) == col("partner_hash"), "semi")


def prune_for_join(rows: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Prune ``rows`` before an inner join with ``lookup`` on ``join_key``, without changing the join result.

    If ``lookup`` has few distinct keys, they are applied as an IN filter so that the scan can skip whole row groups.
    """
    values = [
        value
        for (value,) in lookup.select(join_key).distinct().take(_MAX_IN_LIST_VALUES + 1)
    ]
    return (
        rows
        if len(values) > _MAX_IN_LIST_VALUES
        else rows.where(col(join_key).isin(values))
    )
