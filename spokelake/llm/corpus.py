"""Shared helpers for document operators: id and text columns, the word pattern, and decision lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from spokelake.operators import frames
from spokelake.session import materialize_with_metrics

WORD = r"[^\x20\x09-\x0D]+"
# Estimated size of a narrow numeric row in a broadcast hash table.
_DECISION_ROW_BYTES = 96


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a bigint, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )


def uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def as_decision_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow numeric lookup table, hinting a broadcast join if it fits and a sort-merge join if not."""
    lookup_df, metrics = materialize_with_metrics(df, label, count=count("*"))
    return lookup_df.hint(
        "broadcast"
        if metrics["count"] * _DECISION_ROW_BYTES <= frames.BROADCAST_BYTES
        else "merge"
    )
