"""SparkSession setup and scratch storage in the cluster's shared directory."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spokelake.sources import folders

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raw rows compress to as little as two bytes, so the default split sizes would put too many rows in one task.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "256k",
    # Loads and graph steps repeat their plans; the default cache of 100 classes would recompile them every time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_in_scope: ContextVar[list[DataFrame]] = ContextVar("made_here")
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_ship_package_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the lake's jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("spokelake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokelake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    path = (
        f"{get_shared_folder(spark).rstrip('/')}/spokelake-{label}-{uuid.uuid4().hex}"
    )
    folders.make_temporary(spark, path)
    return path


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate
    size statistics, so the result is broadcast in joins exactly when it is small enough.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark, label)
    rows.write.parquet(f"{scratch_dir}/rows", compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _materialized_paths[materialized_df] = scratch_dir
    _materialized_in_scope.get([]).append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the scratch data of DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        folders.remove_temporary(df.sparkSession, _materialized_paths.pop(df))


def materialize_result(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``compute`` and release the intermediate DataFrames it materialized."""
    token = _materialized_in_scope.set(intermediate_dfs := [])
    try:
        computed_df = compute()
    finally:
        _materialized_in_scope.reset(token)
    result_df = materialize(computed_df, label)
    release(*(df for df in intermediate_dfs if df in _materialized_paths))
    return result_df


def choose_task_count(spark: SparkSession, n_items: int = 0) -> int:
    """Return a task count for expensive items, such as files.

    Uses one task per item, capped at the shuffle partition count but never below the default parallelism.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        min(n_items, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it even if it is not installed on the executors.

    A package imported from an archive is skipped, since it was already distributed through ``--py-files``.
    """
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = (
            f"{create_scratch_folder(spark, 'code')}/spokelake-{uuid.uuid4().hex}.zip"
        )
        folders.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(folders.qualify_path(spark, path))
        _contexts_with_package.add(spark.sparkContext)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
