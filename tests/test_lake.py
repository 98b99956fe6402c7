"""Tests for table publishing, upserts and temporary storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from spokelake.jobs import JOBS
from spokelake.operators.frames import create_local_df
from spokelake.plans.gold.star import build_star_schema, find_key_violations
from spokelake.plans.verify.health import record_health
from spokelake.session import (
    materialize,
    materialize_result,
    release,
    get_shared_folder,
)
from spokelake.sources import folders
from spokelake.sources.batches import KeyedTable
from spokelake.sources.lake import PendingVersion
from spokelake.sources.tables import read_trips
from tests.support.compare import assert_same_rows, ride_ids
from tests.support.tables import trip, write_tables


def test_publish_replaces_table_atomically(spark, lake):
    def read_published():
        return spark.read.parquet(lake.location("gold", "numbers"))

    lake.publish("gold", "numbers", spark.range(3))
    with pytest.raises(PySparkException):
        lake.publish(
            "gold", "numbers", spark.range(9).select(expr("1 div (id - 8)").alias("id"))
        )
    assert read_published().count() == 3
    lake.publish("gold", "numbers", spark.range(2))
    assert read_published().count() == 2


def test_failed_write_or_validation_keeps_previous_version(
    spark, lake, tmp_path, monkeypatch
):
    def run_job(job_name, ride_id):
        rows = [
            trip(ride_id, start_station_id=ride_id),
            trip(ride_id.lower(), ended_at=None),
        ]
        JOBS[job_name](
            spark, write_tables(tmp_path / job_name / ride_id, trips_ny=rows), lake.root
        )

    def write_only_facts(
        pending_version, df, part="", original_write=PendingVersion.write
    ):
        return original_write(
            pending_version, df.filter(lit(part == "fact_rides")), part
        )

    def fail_on_dim_station(
        pending_version, df, part="", original_write=PendingVersion.write
    ):
        if part == "dim_station":
            raise RuntimeError("no space left")
        return original_write(pending_version, df, part)

    for job_name in ("gold_star_schema", "silver_trips_quarantine"):
        run_job(job_name, "A")
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="is held 0 times|do not add up"
        ):
            patch.setattr(PendingVersion, "write", write_only_facts)
            run_job(job_name, "B")
    monkeypatch.setattr(PendingVersion, "write", fail_on_dim_station)
    with pytest.raises(RuntimeError, match="no space"):
        run_job("gold_star_schema", "C")
    lake.create_views()
    query = "SELECT ride_id, station_id FROM gold_fact_rides JOIN gold_dim_station ON start_station_key = station_key"
    assert_same_rows(spark.sql(query), [("A", "A")])
    assert ride_ids(spark.table("silver_trips_quarantine")) == ["a"]
    assert spark.table("silver_trips_quarantine").columns == ["city", *trip(), "reason"]


@pytest.mark.parametrize(
    "name",
    [
        "compact_reloaded_files",
        "silver_trips",
        "gold_star_schema",
        "verify_bronze_report",
    ],
)
def test_rerun_replaces_previous_output(spark, lake, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        trips_ny=[trip("A"), trip("A", load_ts=datetime(2025, 1, 1)), trip("B")],
    )
    first_run_rows = JOBS[name](spark, data_dir, lake.root).collect()
    assert_same_rows(JOBS[name](spark, data_dir, lake.root), first_run_rows)
    assert {path.name for path in Path(lake.root).glob("*/*/*")} == {
        "version=1",
        "version=2",
    }


def test_record_health_overwrites_only_matching_as_of(spark, lake, tmp_path):
    july = datetime(2024, 7, 1)
    august = datetime(2024, 8, 1)
    record_health(
        lake, write_tables(tmp_path / "one", trips_ny=[trip()]), [july, august]
    )
    record_health(
        lake, write_tables(tmp_path / "two", trips_ny=[trip(), trip()]), [august]
    )
    health_df = spark.read.parquet(lake.location("reports", "bronze_health")).filter(
        "table_name = 'trips_ny'"
    )
    assert_same_rows(health_df.select("as_of", "table_rows"), [(july, 1), (august, 2)])


def test_cleanup_is_restricted_to_current_run_temp_dirs(spark, tmp_path):
    df = materialize(spark.range(1, numPartitions=1), "test")
    (file_uri,) = df.inputFiles()
    release(df)
    assert not Path(file_uri.removeprefix("file://")).exists()
    with pytest.raises(ValueError, match="not a temporary folder"):
        folders.remove_temporary(spark, str(tmp_path))
    assert tmp_path.exists()


def test_materialize_result_releases_only_its_intermediate_tables(spark):
    def list_temp_paths():
        return set(folders.glob_paths(spark, f"{get_shared_folder(spark)}/*"))

    input_df = materialize(spark.range(3), "earlier")
    paths_before = list_temp_paths()
    result_df = materialize_result(
        lambda: materialize(materialize(input_df, "one"), "two"), "result"
    )
    assert (
        len(list_temp_paths() ^ paths_before) == 1
        and result_df.count() == input_df.count() == 3
    )


def test_upserts_aggregate_correctly_across_replays_and_compaction(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = KeyedTable(
        spark, str(tmp_path), "key string, n bigint", sum_by_key, rewrite_every=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(
            batch_id,
            create_local_df(spark, table.schema, [("all", 1), (str(batch_id), 1)]),
        )
    assert dict(table.read().collect()) == {"all": 4, "0": 1, "1": 1, "2": 1, "3": 1}
    assert dict(table.read(before=2).collect()) == {"all": 2, "0": 1, "1": 1}


def test_detects_missing_and_duplicate_dimension_keys(spark, tmp_path):
    model = build_star_schema(
        read_trips(spark, write_tables(tmp_path, trips_ny=[trip(end_station_id=None)]))
    )
    invalid_model = model._replace(
        dim_station=model.dim_station.dropna(),
        dim_date=model.dim_date.union(model.dim_date),
    )
    assert_same_rows(
        find_key_violations(invalid_model),
        [("station_key", 0, 0), ("date_key", 20240501, 2)],
    )


def test_materialize_writes_under_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert Path(file_uri.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster)


def test_cluster_rejects_schemeless_paths_outside_checkpoint_dir(cluster, tmp_path):
    checkpoint_dir = cluster.conf.get("spark.checkpoint.dir")
    assert (
        folders.resolve_shared_path(cluster, f"{checkpoint_dir}/a b")
        == f"file:{checkpoint_dir}/a b"
    )
    assert (
        folders.resolve_shared_path(cluster, f"file:{tmp_path}") == f"file:{tmp_path}"
    )
    for path in (str(tmp_path), f"{checkpoint_dir}-other/a", f"{checkpoint_dir}/../a"):
        with pytest.raises(ValueError, match="local disk"):
            folders.resolve_shared_path(cluster, path)
