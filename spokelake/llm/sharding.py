"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each (key, shard) pair gets an exponentially distributed score with the shard's weight as its rate, and the key is
assigned to the lowest-scoring shard. A score depends only on that key and shard, so adding, removing or reweighting
a shard moves rows only to or from that shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, col, lit, log, struct, xxhash64, zip_with

from spokelake.llm.corpus import uniform
from spokelake.operators.prefix_sums import with_prefix_count

_SALT_COLUMN = "__lot"


def assign_shard(key: Column | str, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the key's shard as an index into ``weights``.

    Shards receive rows in proportion to their weights, and a weight of 0 disables a shard. Keys are hashed as strings,
    so widening an integer column does not change assignments. Equal keys share a shard, as do all null keys.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    key = (col(key) if isinstance(key, str) else key).cast("string")
    shards = lit([shard for shard, weight in enumerate(weights) if weight])
    rates = lit([float(weight) for weight in weights if weight])

    def score_shard(shard: Column, rate: Column) -> Column:
        return struct(
            (-log(uniform(lit(seed), shard, key)) / rate).alias("wait"),
            shard.alias("shard"),
        )

    return array_min(zip_with(shards, rates, score_shard))["shard"]


def assign_shards(
    df: DataFrame, key: str, weights: Sequence[float], seed: int = 0
) -> DataFrame:
    """Add or replace the ``shard`` column and ``slot``, a consecutive zero-based index within each shard.

    Slots are ordered by key hash, which randomizes row order, and are computed by multiple tasks per shard. Rows with
    duplicate or null keys are all retained and get adjacent slots, ordered by row hash. Text content has no other
    effect, and empty input returns no rows. ``df`` is read twice, shuffled, and written to scratch space sorted by
    shard and slot. If slots are not needed, ``assign_shard`` or ``write_shards`` is cheaper.
    """
    df = df.drop("shard", "slot")
    sort_key = struct(
        xxhash64(lit(seed), key).alias("key"),
        xxhash64(struct("*").cast("string")).alias("row"),
    )
    sharded = df.withColumns(
        {"shard": assign_shard(key, weights, seed), _SALT_COLUMN: sort_key}
    )
    return with_prefix_count(sharded, "slot", order=[_SALT_COLUMN], by=["shard"]).drop(
        _SALT_COLUMN
    )


def plan_shard_moves(
    df: DataFrame,
    key: str,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    seed: int = 0,
) -> DataFrame:
    """Return the rows that move under ``new_weights``, with ``from_shard`` and ``to_shard``. Requires no shuffle."""
    sharded = df.withColumns(
        {
            "from_shard": assign_shard(key, old_weights, seed),
            "to_shard": assign_shard(key, new_weights, seed),
        }
    )
    return sharded.filter(col("from_shard") != col("to_shard"))


def write_shards(
    df: DataFrame, folder: str, key: str, weights: Sequence[float], seed: int = 0
) -> None:
    """Write ``df`` to a new folder as Parquet partitioned by ``shard``. Large shards are written by multiple tasks."""
    sharded = df.withColumn("shard", assign_shard(key, weights, seed))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
