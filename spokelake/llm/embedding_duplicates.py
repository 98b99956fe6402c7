"""Find near-duplicate embeddings by exact, tiled cosine similarity in the principal component basis.

Rotating the unit vectors preserves cosine similarity but concentrates their norm in the leading dimensions, which
each tile accumulates first. The remaining dimensions contribute at most the product of their norms (Cauchy-Schwarz),
so a pair is pruned as soon as its upper bound falls below the threshold. There are no false negatives.

A vector is shuffled once per block it is compared with, so blocks are large and each task splits them into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spokelake.llm.batches import (
    Batches,
    Columns,
    local_connected_components,
    map_groups,
    map_partitions,
)
from spokelake.operators.components import connected_components
from spokelake.operators.prefix_sums import with_prefix_sum
from spokelake.operators.skew import salted_join
from spokelake.session import materialize, release, choose_task_count

# Absorbs floating-point error from the rotation, so that the bounds never prune a true match.
_TOLERANCE = 1e-9
_STAGES = 4
# While more than this fraction of a tile's pairs remains, a dense matrix product is faster than indexing them.
_DENSE_SHARE = 0.02
_PAIR_BATCH_SIZE = 1 << 12
_GROUP_KEYS = ["label", "width"]
# Memory limit per block, and per-row overhead excluding the vector.
_BLOCK_BYTES, _ROW_BYTES = 16 << 20, 64
_BLOCK_PAIRS_PER_TASK = 2


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as rows, scaling each by a power of two (lossless) to avoid overflow or underflow when squared."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _paired_products(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    products = np.empty(len(i))
    for start in range(0, len(i), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.einsum("ij,ij->i", left[i[batch]], right[j[batch]])
    return products


def find_pairs_above_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices ``i`` and ``j`` and dot products for all unit vector pairs at or above ``threshold``."""
    num_dims = left.shape[1]
    dim_ranges = pairwise(
        sorted({math.ceil(num_dims * stage / _STAGES) for stage in range(_STAGES + 1)})
    )
    products = np.zeros((len(left), len(right)))
    for start, stop in dim_ranges:
        products += left[:, start:stop] @ right[:, start:stop].T
        tail_bound = np.outer(
            np.linalg.norm(left[:, stop:], axis=1),
            np.linalg.norm(right[:, stop:], axis=1),
        )
        is_candidate = np.add(tail_bound, products, out=tail_bound) >= threshold
        if np.count_nonzero(is_candidate) <= _DENSE_SHARE * is_candidate.size:
            break
    i, j = np.nonzero(is_candidate)
    products = products[i, j]
    for start, stop in dim_ranges:
        products += _paired_products(left[:, start:stop], right[:, start:stop], i, j)
        tail_bound = (
            np.linalg.norm(left[:, stop:], axis=1)[i]
            * np.linalg.norm(right[:, stop:], axis=1)[j]
        )
        i, j, products = (
            values[products + tail_bound >= threshold] for values in (i, j, products)
        )
    return i, j, products


def _similar_pairs(
    vectors: np.ndarray,
    rotated: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``left``/``right`` index pairs that meet ``threshold``, rechecking borderline pairs unrotated."""
    i, j, cosines = find_pairs_above_threshold(
        rotated[left], rotated[right], threshold - _TOLERANCE
    )
    i, j = left[i], right[j]
    borderline = np.flatnonzero(cosines < threshold + _TOLERANCE)
    a, b = i[borderline], j[borderline]
    squared_norm_products = _paired_products(vectors, vectors, a, a) * _paired_products(
        vectors, vectors, b, b
    )
    cosines[borderline] = _paired_products(vectors, vectors, a, b) / np.sqrt(
        squared_norm_products
    )
    is_match = (cosines >= threshold) & ((i < j) | (left is not right))
    return i[is_match], j[is_match]


def _max_link_distance(threshold: float) -> float:
    """Return the maximum Euclidean distance between unit vectors whose cosine similarity meets ``threshold``."""
    return math.sqrt(2 - 2 * threshold + _TOLERANCE)


def _candidate_tiles(
    block: np.ndarray, projection: np.ndarray, threshold: float, tile_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile that may contain a match, within one block or between two."""
    sort_order = np.argsort(projection, kind="stable")
    blocks = [
        sort_order[block[sort_order] == block_id] for block_id in np.unique(block)
    ]
    block_chunks = [
        np.array_split(indices, math.ceil(len(indices) / tile_rows))
        for indices in blocks
    ]
    tiles = (
        product(*block_chunks)
        if len(block_chunks) == 2
        else combinations_with_replacement(block_chunks[0], 2)
    )
    return (
        (left, right)
        for left, right in tiles
        if projection[right[0]] - projection[left[-1]] <= _max_link_distance(threshold)
    )


def _principal_axes(vectors_df: DataFrame) -> np.ndarray:
    """Return the principal axes of the unit vectors of the most common dimension, as columns by descending eigenvalue."""
    most_common = (
        vectors_df.groupBy("width").count().orderBy(desc("count"), "width").first()
    )
    num_dims = most_common.width if most_common else 0

    def compute_gram_matrix(batches: Batches) -> Iterator[Columns]:
        total = np.zeros((num_dims, num_dims))
        for unit_vectors in (
            _l2_normalize(_to_scaled_matrix(batch["vector"])) for batch in batches
        ):
            total += unit_vectors.T @ unit_vectors
        if total.any():
            yield {"row": np.arange(num_dims), "sums": list(total)}

    partial_df = map_partitions(
        vectors_df.filter(col("width") == num_dims).select("vector"),
        compute_gram_matrix,
        "row bigint, sums array<double>",
    )
    cells = (
        partial_df.select("row", posexplode("sums"))
        .groupBy("row", "pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
    )
    gram_matrix = np.zeros((num_dims, num_dims))
    gram_matrix[cells["row"].to_numpy(), cells["pos"].to_numpy()] = cells[
        "sum"
    ].to_numpy()
    return np.linalg.eigh(gram_matrix).eigenvectors[:, ::-1].copy()


def _project_onto(direction: np.ndarray) -> Column:
    """Return the scalar projection of each row's normalized vector onto ``direction``."""

    def dot(x: Column, y: Column) -> Column:
        terms = zip_with(x, y, lambda a, b: coalesce(a * b, lit(0.0)))
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    scaled = transform("vector", lambda value: value / col("largest"))
    return dot(scaled, lit(direction)) / sqrt(dot(scaled, scaled))


def _rows_per_block(vectors_df: DataFrame, tile_rows: int) -> int:
    """Choose the largest block size that fits in memory and still spreads the largest label across all tasks."""
    max_rows, max_dims = (
        size or 1
        for size in vectors_df.groupBy(*_GROUP_KEYS)
        .count()
        .agg(F.max("count"), F.max("width"))
        .first()
    )
    num_blocks = math.sqrt(
        2 * _BLOCK_PAIRS_PER_TASK * choose_task_count(vectors_df.sparkSession, max_rows)
    )
    return max(
        tile_rows,
        min(
            math.ceil(max_rows / num_blocks),
            _BLOCK_BYTES // (8 * max_dims + _ROW_BYTES),
        ),
    )


def _block_pairs(
    vectors_df: DataFrame, axes: np.ndarray, threshold: float, block_rows: int
) -> DataFrame:
    """Replicate each vector once per candidate block pair (``low``, ``high``) that includes its ``block``.

    Each label's vectors are split into blocks along the first principal component. Block pairs that are too far
    apart on that axis to contain a match are pruned.
    """
    projected_df = materialize(
        vectors_df.select(
            "node", *_GROUP_KEYS, _project_onto(axes[:, :1].ravel()).alias("along")
        ),
        "places",
    )
    ranked_df = with_prefix_sum(
        projected_df, "rank", lit(1), order=["along", "node"], by=_GROUP_KEYS
    )
    blocked_df = ranked_df.withColumn("block", expr(f"rank div {block_rows}"))

    ranges_df = blocked_df.groupBy(*_GROUP_KEYS, "block").agg(
        F.min("along").alias("from"), F.max("along").alias("to")
    )
    max_distance = _max_link_distance(threshold)
    label_window = Window.partitionBy(*_GROUP_KEYS)
    # Sweep line over block ranges extended by max_distance: a block overlaps those that start by its end, except
    # those that end before its start. The window holds only two rows per block.
    endpoints_df = ranges_df.selectExpr(
        *_GROUP_KEYS,
        "block",
        f"stack(2, `from`, false, `to` + {max_distance}D, true) AS (at, is_end)",
    )
    sweep_window = label_window.orderBy("at", "is_end")
    is_end = col("is_end")
    bound = when(is_end, count_if(~is_end).over(sweep_window) - 1).otherwise(
        count_if(is_end).over(sweep_window)
    )
    overlaps = endpoints_df.withColumn("bound", bound).groupBy(*_GROUP_KEYS, "block")
    overlaps = overlaps.agg(F.min("bound").alias("first"), F.max("bound").alias("last"))
    return (
        blocked_df.join(overlaps, [*_GROUP_KEYS, "block"])
        .join(vectors_df.select("node", "copies", "vector"), "node")
        .withColumn("other", explode(sequence("first", "last")))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            "node", "copies", "vector", "along", *_GROUP_KEYS, "block", "low", "high"
        )
    )


def _compare_block_pairs(
    pairs_df: DataFrame, axes: np.ndarray, threshold: float, tile_rows: int
) -> DataFrame:
    """Return one row per block pair and matched ``node``, with its ``links`` count and local component root ``via``."""
    broadcast_axes = pairs_df.sparkSession.sparkContext.broadcast(axes)

    def compare_blocks(pair: pa.Table) -> Columns:
        pair = pair.sort_by("node")
        nodes, copies, block, projection = (
            pair[name].to_numpy() for name in ("node", "copies", "block", "along")
        )
        vectors = _to_scaled_matrix(pair["vector"].combine_chunks())
        rotation = broadcast_axes.value
        rotated = (
            _l2_normalize(vectors) @ rotation
            if vectors.shape[1] == len(rotation)
            else _l2_normalize(vectors)
        )
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for left, right in _candidate_tiles(block, projection, threshold, tile_rows):
            i, j = _similar_pairs(vectors, rotated, left, right, threshold)
            if len(i):
                np.add.at(link_counts, i, copies[j])
                np.add.at(link_counts, j, copies[i])
                roots = local_connected_components(len(nodes), roots[i], roots[j])[
                    roots
                ]
        linked = np.flatnonzero(link_counts)
        return {
            "node": nodes[linked],
            "links": link_counts[linked],
            "via": nodes[roots[linked]],
        }

    return map_groups(
        pairs_df,
        [*_GROUP_KEYS, "low", "high"],
        compare_blocks,
        "node bigint, links bigint, via bigint",
    )


def embedding_components(
    embeddings_df: DataFrame, threshold: float, tile_rows: int = 1024
) -> DataFrame:
    """Cluster embeddings by linking rows with the same label and a cosine similarity of at least ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``. Returns one row per input row: ``vec_id``, ``n_links`` (links to
    other rows), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is its
    own). Identical vectors are deduplicated first. Each task holds two blocks of bounded size, compares ``tile_rows``
    rows of each at a time, and emits link counts and a spanning forest instead of every matching pair.

    Rows are never linked if the label is null, or the vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions never link. Rows with duplicate or null ids are compared like any other; null ids
    sort last. Empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    max_abs = array_max(
        transform("embedding", lambda value: coalesce(F.abs(value), lit(math.inf)))
    )
    vectors_df = embeddings_df.select(
        col("vec_id").cast("bigint"),
        "label",
        col("embedding").alias("vector"),
        max_abs.alias("largest"),
    )
    is_valid = (
        col("label").isNotNull() & (col("largest") > 0) & (col("largest") < math.inf)
    )
    digest = struct(
        *(
            xxhash64(lit(seed), "label", "vector").alias(f"half_{seed}")
            for seed in range(2)
        )
    )
    # Materialize the generated ids before using them, so that a task retry cannot change them.
    vectors_df = materialize(
        vectors_df.withColumns(
            {"node": monotonically_increasing_id(), "digest": when(is_valid, digest)}
        ),
        "vectors",
    )
    valid_df = vectors_df.dropna(subset=["digest"])
    invalid_df = vectors_df.filter(isnull("digest"))

    distinct_df = valid_df.groupBy("digest", "label", "vector", "largest").agg(
        F.min("node").alias("node"),
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
    )
    distinct_df = materialize(
        distinct_df.withColumn("width", F.size("vector")), "distinct-vectors"
    )
    axes = _principal_axes(distinct_df)
    pairs_df = _block_pairs(
        distinct_df, axes, threshold, _rows_per_block(distinct_df, tile_rows)
    )
    links_df = materialize(
        _compare_block_pairs(pairs_df, axes, threshold, tile_rows), "tile-links"
    )

    assignments_df = (
        distinct_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            connected_components(links_df.selectExpr("node AS a", "via AS b")),
            "node",
            "left",
        )
        .selectExpr(
            "digest",
            "first_id",
            "copies",
            "nvl(links, 0) + copies - 1 AS n_links",
            "nvl(root, node) AS root",
        )
    )
    assignments_df = materialize(assignments_df, "placed-vectors")
    components_df = assignments_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n")
    )
    assignments_df = materialize(
        salted_join(
            assignments_df,
            materialize(components_df, "components"),
            "root",
            "n",
            "digest",
        ),
        "placed-vectors",
    )
    release(distinct_df, links_df)
    singletons_df = invalid_df.selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    clustered_df = salted_join(
        valid_df, assignments_df, "digest", "copies", spread_by="node"
    ).select(singletons_df.columns)
    return clustered_df.union(singletons_df).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )
