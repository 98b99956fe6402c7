"""Helpers for running NumPy on size-limited Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokelake.session import ship_package

BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]


def _split_oversized_batch(batch: pa.RecordBatch) -> Batches:
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        yield from _split_oversized_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_oversized_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python to about ``BATCH_BYTES`` for jobs run in this context.

    Spark's default batches of text are many times larger than a task processes at once, and each is held twice
    in JVM off-heap memory and again by the Python worker.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF, None)
    # Spark closes a batch only after a row exceeds the limit. Leave headroom to avoid splitting it again.
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES * 7 // 8)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_CONF)
        else:
            spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def _release_freed_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks, and allocators do not share freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches, each limited to a few megabytes or a single row."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Batches:
        _release_freed_memory()
        for result in func(
            chunk for batch in batches for chunk in _split_oversized_batch(batch)
        ):
            yield pa.RecordBatch.from_pydict(dict(result), arrow_schema)
        _release_freed_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch independently, using ``map_partitions``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(dict(func(group)), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[code] for code in codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once. Blank text gives ''."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.fill_null(""))
    )
    words = word_lists.flatten().dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to a list of strings, much faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def as_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element ``i`` is the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
