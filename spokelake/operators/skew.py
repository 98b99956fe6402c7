"""Many-to-one joins for skewed data, where a single join key may account for a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from spokelake.operators import frames
from spokelake.session import materialize_with_metrics

HOT_KEYS = 10_000
_ROWS_PER_SALT = 64
_MAX_SALT_BUCKETS = 4096
_PARTS, _SALT = "__parts", "__salt"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup`` on ``key``, salting hot keys to distribute their rows across tasks.

    ``lookup`` has one row per key, with that key's approximate row count in ``df`` in ``count_col``. It is read
    twice, so it should be materialized. A hot key's lookup row is replicated once per salt bucket. The salt is a
    hash of ``spread_by``, which should vary among the rows of a key. Only the ``HOT_KEYS`` most frequent keys are
    broadcast for salting; any other key accounts for less than 1 / ``HOT_KEYS`` of the rows.
    """
    num_buckets = least(
        greatest(ceil(col(count_col) / _ROWS_PER_SALT), lit(1)), lit(_MAX_SALT_BUCKETS)
    ).cast("bigint")
    hot_keys = (
        lookup.filter(col(count_col) > _ROWS_PER_SALT)
        .orderBy(desc(count_col), key)
        .limit(HOT_KEYS)
    )
    salted = df.join(
        broadcast(hot_keys.select(key, num_buckets.alias(_PARTS))), key, "left"
    ).withColumn(_SALT, zeroifnull(pmod(xxhash64(spread_by), col(_PARTS))))
    replicated_lookup = lookup.withColumn(
        _SALT, explode(sequence(lit(0).cast("bigint"), num_buckets - 1))
    )
    return salted.join(replicated_lookup, [key, _SALT], how).drop(_PARTS, _SALT)


def join_totals(
    df: DataFrame,
    totals: DataFrame,
    key: str,
    count_col: str,
    spread_by: Column | str,
    row_bytes: Column | int,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to its per-key ``totals``, using a broadcast join if they fit and ``salted_join`` otherwise.

    ``totals`` is materialized, and its size is estimated at ``row_bytes`` per row.
    """
    totals, metrics = materialize_with_metrics(
        totals, f"totals-by-{key}", bytes=zeroifnull(F.sum(lit(row_bytes)))
    )
    if metrics["bytes"] <= frames.BROADCAST_BYTES:
        return df.join(broadcast(totals), key, how)
    return salted_join(df, totals, key, count_col, spread_by, how)
