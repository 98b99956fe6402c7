"""Run streaming queries with the ``availableNow`` trigger. Each keeps its checkpoint and sink under one folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spokelake.sources import folders
from spokelake.sources.batches import KeyedTable


def _run_available_now(writer: DataStreamWriter, folder: str) -> None:
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def list_committed_files(spark: SparkSession, folder: str) -> set[str]:
    """Return the input files of all committed batches, read from the checkpoint of a single-source stream."""
    committed_batch_ids = [
        int(path.rpartition("/")[2])
        for path in folders.glob_paths(spark, f"{folder}/checkpoint/commits/[0-9]*")
    ]
    if not committed_batch_ids:
        return set()
    source_log = spark.read.schema("path string, batchId bigint").json(
        f"{folder}/checkpoint/sources/0"
    )
    return {
        row.path
        for row in source_log.filter(
            source_log.batchId <= max(committed_batch_ids)
        ).collect()
    }


def run_stream(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass each new micro-batch of ``stream`` to ``write_batch``.

    After a restart, the last batch may be replayed with the same batch ID, so ``write_batch`` must be idempotent.
    """
    _run_available_now(
        stream.writeStream.outputMode(output_mode).foreachBatch(write_batch), folder
    )


def append_stream_to_files(stream: DataFrame, folder: str) -> DataFrame:
    """Append new rows from ``stream`` to a Parquet sink exactly once, and return the sink's rows."""
    _run_available_now(
        stream.writeStream.format("parquet").option("path", f"{folder}/sink"), folder
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/sink")


def upsert_stream_to_table(
    stream: DataFrame, folder: str, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Upsert new rows from ``stream`` into a keyed sink, and return the sink's rows."""
    sink = KeyedTable(
        stream.sparkSession, f"{folder}/sink", stream.schema.toDDL(), merge
    )
    run_stream(
        stream,
        folder,
        lambda batch_df, batch_id: sink.upsert(batch_id, merge(batch_df)),
    )
    return sink.read()
