"""Tests for tiled embedding comparison against a brute-force pairwise reference."""

import math

import numpy as np
import pytest

from spokelake.llm import embedding_duplicates
from spokelake.llm.embedding_duplicates import (
    embedding_components,
    find_pairs_above_threshold,
)
from spokelake.llm.queries import near_duplicate_embeddings
from spokelake.operators.frames import create_local_df
from tests.llm.support import (
    assert_query_matches_sql,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(count, width, seed=0):
    """Generate clustered vectors with varying noise levels, scaled along randomly rotated axes."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width))[rng.integers(12, size=count)]
    noisy = centres + rng.normal(size=(count, width)) * rng.choice(
        [0, 0.1, 0.3, 1], size=(count, 1)
    )
    return (
        noisy
        * 0.8 ** np.arange(width)
        @ np.linalg.qr(rng.normal(size=(width, width))).Q
    )


@pytest.mark.parametrize(
    ("width", "least"), [(1, 0.9), (3, 0.5), (30, 0.93), (30, 0.999), (64, -1.1)]
)
def test_pruned_search_matches_brute_force(width, least):
    left, right = np.split(unit(generate_clustered_vectors(300, width)), [130])
    i, j, products = find_pairs_above_threshold(left, right, least)
    assert (
        np.column_stack([i, j]).tolist()
        == np.argwhere(left @ right.T >= least).tolist()
    )
    assert products == pytest.approx((left @ right.T)[i, j])


def test_prunes_dissimilar_pairs_after_leading_dimensions(monkeypatch):
    vectors = unit(
        np.random.default_rng(0).normal(size=(300, 64)) * 0.9 ** np.arange(64)
    )
    candidate_counts = []
    paired_products = embedding_duplicates._paired_products
    monkeypatch.setattr(
        embedding_duplicates,
        "_paired_products",
        lambda *args: candidate_counts.append(len(args[2])) or paired_products(*args),
    )
    find_pairs_above_threshold(vectors, vectors, 0.93)
    assert len(candidate_counts) == 3 and candidate_counts[0] < 0.02 * 300**2


@pytest.mark.parametrize("n_blocks", [1, 2])
def test_tiles_cover_nearby_pairs_once_and_skip_distant_pairs(n_blocks):
    projections = np.random.default_rng(0).uniform(-1, 1, 200)
    block_ids = (projections > 0) * (n_blocks - 1)
    pair_counts = np.zeros((200, 200), int)
    for left, right in embedding_duplicates._candidate_tiles(
        block_ids, projections, 0.98, tile_rows=7
    ):
        pair_counts[np.ix_(left, right)] += 1
    gap = projections - projections[:, None]
    is_candidate = (
        (gap > 0) & (gap <= 0.2) & (block_ids - block_ids[:, None] == n_blocks - 1)
    )
    assert (
        is_candidate.any()
        and (pair_counts[is_candidate] == 1).all()
        and not pair_counts[gap > 0.6].any()
    )


def test_edges_and_components_match_reference_across_blocks_and_tiles(spark):
    vectors = generate_clustered_vectors(400, 16)
    labels = np.arange(400) % 4 // 3
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    roots = reference_connected_components(range(400), lambda a, b: adjacency[a, b])
    embeddings_df = create_local_df(
        spark, EMBEDDINGS_SCHEMA, zip(range(400), vectors.tolist(), labels.tolist())
    )
    expected = [
        (n, int(adjacency[n].sum()), roots[n], roots[n] == n) for n in range(400)
    ]
    assert_same_rows(embedding_components(embeddings_df, 0.93, tile_rows=8), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = [(100 + n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)] + [
        (98, [1.0, 0.0], None),
        (99, [1.0, 0.0], None),
    ]
    rows += [(97, [1.0, 0.0, 0.0], 1), (96, [1.0, 0.0], 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    # The cosine similarity of the first two vectors is exactly the threshold.
    rows += [
        (1, [3.0, 4.0], 1),
        (2, [1e300, 0.0], 1),
        (3, [1e-300, -1e-300], 1),
        (3, [1e-300, -1e-300], 1),
        (None, [-1.0, 9.0], 1),
    ]
    expected += [
        (1, 2, 1, True),
        (2, 3, 1, False),
        (3, 2, 1, False),
        (3, 2, 1, False),
        (None, 1, 1, False),
    ]
    assert_same_rows(
        embedding_components(
            with_conflicting_columns(create_local_df(spark, EMBEDDINGS_SCHEMA, rows)),
            0.6,
        ),
        expected,
    )


def test_empty_input_returns_no_components(spark):
    assert embedding_components(
        create_local_df(spark, EMBEDDINGS_SCHEMA), 0.93
    ).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    embeddings_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    shifted_df = embeddings_df.selectExpr(
        "vec_id + 10000",
        "transform(embedding, x -> float(x + vec_id % 10 / 100))",
        "label",
    )
    embeddings_df.union(shifted_df).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_query_matches_sql(spark, near_duplicate_embeddings, str(tmp_path))
