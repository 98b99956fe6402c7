"""Tests for shard assignment with rendezvous hashing."""

from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import concat, lit

from spokelake.llm.queries import document_shards
from spokelake.llm.sharding import (
    assign_shards,
    plan_shard_moves,
    assign_shard,
    write_shards,
)
from tests.llm.support import documents, force_partitions
from tests.support.compare import assert_same_rows
from tests.support.tables import table_rows

NUM_KEYS = 40_000


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = dict(
        spark.range(NUM_KEYS)
        .groupBy(assign_shard("id", [1, 0, 3, 4]))
        .count()
        .collect()
    )
    assert sizes == pytest.approx(
        {0: NUM_KEYS / 8, 2: NUM_KEYS * 3 / 8, 3: NUM_KEYS / 2}, rel=0.05
    )


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        ([1, 1, 1, 1, 1], "to_shard", 4, 1 / 5),
        ([1, 0, 1, 1], "from_shard", 1, 1 / 4),
        ([1, 1, 3, 1], "to_shard", 2, 1 / 4),
    ],
    ids=["one more", "one retired", "one heavier"],
)
def test_rebalancing_moves_only_required_rows(spark, after, side, shard, share):
    moves_df = plan_shard_moves(spark.range(NUM_KEYS), "id", [1, 1, 1, 1], after)
    assert dict(moves_df.groupBy(side).count().collect()) == pytest.approx(
        {shard: NUM_KEYS * share}, rel=0.05
    )


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(
    spark, tmp_path
):
    rows = [
        (None, None),
        (None, ""),
        (1, "x" * 1_000_000),
        *[(2, "copy")] * 3,
        *((7, str(n)) for n in range(100)),
    ]
    rows += [(n, "text") for n in range(100, 300)]

    def shard_rows(rows):
        return assign_shards(
            documents(rows).selectExpr("*", "'old' AS shard", "'old' AS slot"),
            "doc_id",
            [1, 2, 1],
        )

    with force_partitions(spark):
        assignments = shard_rows(rows).collect()
    assert_contiguous_slots(assignments)
    assert len(assignments) == len(rows) and len(
        {(row.doc_id, row.shard) for row in assignments}
    ) == len(dict(rows))
    assert_same_rows(shard_rows(reversed(rows)), assignments)
    assert shard_rows([]).isEmpty()
    write_shards(documents(rows), str(tmp_path / "shards"), "doc_id", [1, 2, 1])
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard"
    )
    assert_same_rows(
        written_df, [(row.doc_id, row.text, row.shard) for row in assignments]
    )


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights"):
        assign_shard("id", weights)


def test_report_is_computed_from_sharded_output(spark, tmp_path, monkeypatch):
    docs_df = documents([(1, "één"), (2, None), (None, "three")])
    sharded_dfs = []
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    def assign_and_mark(df, *args):
        sharded_dfs.append(assign_shards(df, *args))
        return sharded_dfs[0].withColumn("text", concat("text", lit("!")))

    monkeypatch.setattr("spokelake.llm.queries.assign_shards", assign_and_mark)
    report_df = document_shards(spark, str(tmp_path))
    assert sharded_dfs[0].columns == [*docs_df.columns, "shard", "slot"]
    assert report_df.columns == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    marked_texts = {1: "één!".encode(), 2: b"!", None: b"three!"}
    assert_same_rows(
        report_df.select(report_df.columns[:3]),
        [(n, len(text) + 8, crc32(text)) for n, text in marked_texts.items()],
    )


def test_assigns_every_sample_document_to_a_shard(spark, sample_dir):
    assignments = document_shards(spark, sample_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in table_rows(sample_dir, "documents")
    }
    assert sorted(row[:3] for row in assignments) == [
        (n, len(text) + 8, crc32(text)) for n, text in sorted(texts.items())
    ]
    assert {row.shard for row in assignments} == set(range(24))
    assert {row.grown_shard for row in assignments if row.grown_shard != row.shard} == {
        24
    }
    assert_contiguous_slots(assignments)
