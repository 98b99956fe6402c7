"""Test skew handling with hot keys that hold a third of all rows and size-based broadcasts disabled."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from spokelake.operators import components, frames
from spokelake.operators.graph import with_group_size
from spokelake.operators.prefix_sums import with_prefix_sum
from spokelake.operators.rides import flag_possible_duplicates
from spokelake.operators.skew import salted_join
from spokelake.plans.models.rides import _with_station_log_odds
from spokelake.session import get_shared_folder
from spokelake.sources import folders
from tests.support.compare import assert_same_rows

NUM_ROWS = 12_000
HOT_KEYS = pytest.mark.parametrize("hot", ["'hot'", "NULL"])


@pytest.fixture
def as_if_large(spark, monkeypatch):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)


def make_skewed_df(spark, column, hot_key):
    return spark.range(NUM_ROWS, numPartitions=1).withColumn(
        column, expr(f"if(id % 3 = 0, {hot_key}, string(id div 3))")
    )


def assert_balanced_partitions(df):
    partitions = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("n"), F.max(F.hash("*")))
        .collect()
    )
    assert sum(partition.n for partition in partitions) == NUM_ROWS
    assert max(partition.n for partition in partitions) < NUM_ROWS / 5


@HOT_KEYS
def test_duplicate_flagging_keeps_partitions_balanced(spark, as_if_large, hot):
    assert_balanced_partitions(
        flag_possible_duplicates(
            make_skewed_df(spark, "ride_id", hot).drop("id")
        ).filter("may_repeat")
    )


@HOT_KEYS
def test_station_log_odds_keeps_partitions_balanced(spark, as_if_large, hot):
    rides = make_skewed_df(spark, "station_id", hot).withColumn(
        "label", expr("double(id % 2)")
    )
    assert_balanced_partitions(_with_station_log_odds(rides, 0.5))


def test_group_size_is_correct_and_keeps_partitions_balanced(spark, as_if_large):
    members = with_group_size(
        make_skewed_df(spark, "label", "'hot'").withColumn("node", expr("string(id)")),
        "label",
    )
    assert_balanced_partitions(
        members.filter(f"size = if(label = 'hot', {NUM_ROWS // 3}, 2)")
    )


def test_salted_join_matches_keys_beyond_hot_key_limit(spark, monkeypatch):
    monkeypatch.setattr("spokelake.operators.skew.HOT_KEYS", 2)
    df = spark.range(2000).withColumn("key", expr("id % 6"))
    joined = salted_join(
        df,
        df.groupBy("key").count().filter("key < 5"),
        "key",
        "count",
        "id",
        how="left",
    )
    assert_same_rows(
        joined,
        [(n % 6, n, (334, 334, 333, 333, 333, None)[n % 6]) for n in range(2000)],
    )


@HOT_KEYS
def test_prefix_sums_span_partitions(spark, as_if_large, hot):
    totals = with_prefix_sum(
        make_skewed_df(spark, "key", hot), "before", col("id"), order=["id"], by=["key"]
    )
    hot_ids = range(0, NUM_ROWS, 3)
    expected = [
        *zip(hot_ids, accumulate(hot_ids, initial=0)),
        *((n + 1, 0) for n in hot_ids),
        *((n + 2, n + 1) for n in hot_ids),
    ]
    assert_same_rows(totals.select("id", "before"), expected)


def test_connected_components_handles_chains_and_hubs_and_keeps_only_final_table(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_STAR_LINKS", 100)
    chain = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    hub = spark.range(1000, 2000).selectExpr("2000 AS a", "id AS b")
    paths_before = folders.glob_paths(spark, f"{get_shared_folder(spark)}/*")
    roots = components.connected_components(chain.union(hub))
    assert_same_rows(
        roots, [*((n, 0) for n in range(61)), *((n, 1000) for n in range(1000, 2001))]
    )
    assert (
        len(folders.glob_paths(spark, f"{get_shared_folder(spark)}/*"))
        == len(paths_before) + 1
    )
