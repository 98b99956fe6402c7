"""Near-duplicate text detection with Order MinHash (Marçais et al., 2019), verified by banded alignment.

Each text is represented as a sequence of word shingles. Two texts are similar if their edit distance is a small
fraction of the longer sequence, so texts with the same content in a different order do not match.

1. Texts with identical sequences are deduplicated into one *node*, regardless of the number of copies.
2. Nodes that share a sketch key form a bucket. Buckets with the same first document form a *group*.
3. One task links the similar nodes of each group. *Oversized* groups are split into overlapping blocks instead.
4. An oversized group is complete if it now forms a single duplicate class. Otherwise, texts that cannot match are
   pruned, and those outside its largest class are compared with the rest of the group, one block pair at a time.

Bucket sizes are not capped: the resulting classes are the same as if every pair in every group had been aligned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from spokelake.llm.batches import (
    Columns,
    as_binaries,
    local_connected_components,
    map_batches,
    map_groups,
)
from spokelake.llm.corpus import as_decision_lookup, select_id_and_text
from spokelake.llm.shingles import (
    MULTIPLE_OWNERS,
    hash_functions,
    labelled,
    min_required_matches,
    order_minhash,
    shingle_sequences,
    find_shingle_owners,
    spanning_links,
)
from spokelake.operators.components import connected_components
from spokelake.operators.frames import join_null_safe
from spokelake.operators.skew import salted_join
from spokelake.session import materialize, materialize_result, materialize_with_metrics

# Per-row overhead added to each text's size, so that blocks of short texts are also bounded.
_ROW_BYTES = 1024
_ROW_KEY = ["doc_id", "text_key"]


@dataclass(frozen=True)
class OrderMinHash:
    """Settings for near-duplicate detection.

    Texts match if 1 - edit distance / longer length, over shingles of ``shingle_words``, is at least ``similarity``.
    Each of the ``keys`` hash functions selects ``picks`` shingles. With the defaults, a pair at the threshold has a
    Jaccard similarity of 2/3 and a false negative rate of about 1 in 1,000; at Jaccard 0.8, it is 1 in 20 million.
    Each task holds about two blocks of ``block_bytes`` at a time.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    keys: int = 32
    picks: int = 4
    block_bytes: int = 1 << 19
    seed: int = 0


def near_duplicate_classes(
    docs: DataFrame, settings: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and a ``text_key`` hash for each row of ``docs``.

    A duplicate class is a connected component of similar rows. Its id is its smallest ``doc_id``, and exactly one row
    with that id is marked ``kept``. Case and whitespace type are ignored. Null, empty and blank texts form one class,
    texts shorter than a shingle match only their copies, and long texts are not truncated. Rows with null or
    duplicate ids are classified by their own text, and null ids sort last. Empty input returns no rows.
    """
    texts = select_id_and_text(docs, xxhash64("text").alias("text_key"))
    sketches = materialize(_compute_sketches(texts, settings), "sketches")
    classes = materialize_result(
        lambda: _build_duplicate_classes(sketches, texts, settings), "class-of-text"
    )
    return salted_join(
        sketches, classes, "digest", "copies", spread_by="node", how="left"
    ).select(
        "doc_id",
        coalesce("keeper.doc_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce(col("keeper.node") == col("node"), lit(True)).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per class from ``near_duplicate_classes``, preserving all columns.

    Ties between rows with the same id and text are broken by a row hash. Only those rows are shuffled to break ties.
    """
    classes = near_duplicate_classes(docs, settings)
    decisions = classes.groupBy(*_ROW_KEY).agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    decisions = as_decision_lookup(
        decisions.filter("NOT all_stay").drop("all_stay"), "duplicates"
    )
    rows = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_key"),
    )
    unaffected_rows = join_null_safe(rows, decisions, _ROW_KEY, "left_anti").select(
        "row.*"
    )
    if decisions.filter("one_stays").isEmpty():
        return unaffected_rows
    tied_rows = join_null_safe(
        rows, decisions.filter("one_stays"), _ROW_KEY, "left_semi"
    )
    deduplicated = tied_rows.groupBy(*_ROW_KEY).agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return unaffected_rows.union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, settings: OrderMinHash) -> DataFrame:
    """Compute each row's sketch ``keys`` and shingle ``digest``. The ``node`` id is stable only once materialized."""
    hash_fns = hash_functions(settings.keys, settings.seed)

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sequences = shingle_sequences(batch["text"], settings.shingle_words)
        keys = np.concatenate(
            [
                order_minhash(sequence, hash_fns, settings.picks)
                for sequence in sequences
            ]
        )
        return {name: batch[name] for name in (*_ROW_KEY, "bytes")} | {
            "digest": [xxh3_128_digest(sequence.tobytes()) for sequence in sequences],
            "keys": pa.ListArray.from_arrays(
                np.arange(0, len(keys) + 1, settings.keys), keys.view(np.int64)
            ),
        }

    texts_with_size = texts.withColumn(
        "bytes", octet_length("text").cast("bigint") + _ROW_BYTES
    )
    schema = "doc_id bigint, text_key bigint, bytes bigint, digest binary, keys array<bigint>"
    return map_batches(texts_with_size, sketch_batch, schema).withColumn(
        "node", monotonically_increasing_id()
    )


def _build_duplicate_classes(
    rows: DataFrame, texts: DataFrame, settings: OrderMinHash
) -> DataFrame:
    """Return ``copies``, the class representative (``keeper``) and ``class_size`` per ``digest`` with a duplicate."""
    first_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), *_ROW_KEY, "node")
    ).alias("first")
    sketch_aggs = (F.min(name).alias(name) for name in ("bytes", "keys"))
    nodes = rows.groupBy("digest").agg(
        first_row, count("*").alias("copies"), *sketch_aggs
    )
    nodes = materialize(nodes.select("*", "first.*"), "distinct-texts")

    members = nodes.join(
        _find_component_roots(nodes, texts, settings), "node", "left"
    ).filter("root IS NOT NULL OR copies > 1")
    members = materialize(
        members.selectExpr("digest", "first", "copies", "nvl(root, node) AS root"),
        "classed",
    )
    classes = members.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    members = salted_join(
        members,
        materialize(classes, "classes"),
        "root",
        "class_size",
        spread_by="digest",
    )
    return members.select("digest", "copies", "keeper", "class_size")


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, settings: OrderMinHash
) -> DataFrame:
    """Map each ``node`` that is similar to another to the ``root`` of its connected component."""
    members = materialize_result(lambda: _group_members(nodes), "groups")
    candidates = nodes.join(members, "node", "left_semi").select(*_ROW_KEY, "node")
    texts = join_null_safe(
        texts, as_decision_lookup(candidates, "candidates"), _ROW_KEY
    ).select("node", "text")
    texts = materialize(texts.dropDuplicates(["node"]), "candidate-texts")

    n_blocks = least(ceil(F.sum("bytes") / settings.block_bytes), ceil(count("*") / 2))
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n"), n_blocks.alias("blocks")
    )
    group_sizes, metrics = materialize_with_metrics(
        group_sizes, "group-sizes", crowded=count_if(col("blocks") > 1)
    )
    members = salted_join(members, group_sizes, "group", "n", spread_by="node").drop(
        "n"
    )
    # Assign each text to two random blocks, so that the overlap connects all blocks of a group of duplicates.
    block_ids = array_distinct(
        array(*(_assign_block(col("blocks"), salt) for salt in range(2)))
    )
    assignments = members.join(texts, "node").withColumns(
        {"root": col("node"), "unit": explode(block_ids)}
    )
    roots = connected_components(_find_similarity_links(assignments, settings))
    if metrics["crowded"]:
        oversized = members.filter("blocks > 1").join(roots, "node", "left")
        oversized = materialize(
            oversized.selectExpr("group", "node", "bytes", "nvl(root, node) AS root"),
            "crowds",
        )
        extra_links, metrics = materialize_with_metrics(
            _links_across_blocks(oversized, texts, settings), "links", links=count("*")
        )
        if metrics["links"]:
            roots = connected_components(extra_links.union(roots))
    return roots


def _assign_block(n_blocks: Column, salt: int) -> Column:
    return pmod(xxhash64("group", "node", lit(salt)), n_blocks)


def _group_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its ``bytes`` and the bucket's first node as ``group``."""
    entries = nodes.select("node", "doc_id", "bytes", explode("keys").alias("key"))
    first_node = min_by("node", zeroifnull("doc_id")).alias("group")
    buckets = materialize(
        entries.groupBy("key").agg(first_node, count("*").alias("n")).filter("n > 1"),
        "buckets",
    )
    return (
        salted_join(entries, buckets, "key", "n", spread_by="node")
        .select("group", "node", "bytes")
        .distinct()
    )


def _find_similarity_links(assignments: DataFrame, settings: OrderMinHash) -> DataFrame:
    """Within each ``unit`` of a group, link each ``root`` to the smallest root reachable through similar texts."""

    def find_unit_links(unit: pa.Table) -> Columns:
        roots, classes = np.unique(unit["root"].to_numpy(), return_inverse=True)
        sequences = shingle_sequences(
            unit["text"].combine_chunks(), settings.shingle_words
        )
        pairs = np.array(
            list(spanning_links(sequences, classes, settings.similarity)), int
        ).reshape(-1, 2)
        min_roots = roots[local_connected_components(len(roots), *classes[pairs.T])]
        return {"a": roots[min_roots < roots], "b": min_roots[min_roots < roots]}

    return map_groups(
        assignments.select("group", "unit", "root", "text"),
        ["group", "unit"],
        find_unit_links,
        "a bigint, b bigint",
    )


def _links_across_blocks(
    crowd: DataFrame, texts: DataFrame, settings: OrderMinHash
) -> DataFrame:
    """Find links between classes of an oversized group that were missed because their texts shared no block."""
    member_texts = texts.join(crowd.drop("group").distinct(), "node")
    member_texts, metrics = materialize_with_metrics(
        member_texts, "crowd-texts", bytes=F.sum("bytes")
    )
    candidates = _filter_candidate_nodes(
        member_texts, math.ceil(metrics["bytes"] / settings.block_bytes), settings
    )
    crowd = materialize(crowd.join(candidates, "node"), "crowds")

    classes = crowd.groupBy("group", "root").agg(
        F.sum("bytes").alias("bytes"), count("*").alias("n")
    )
    multi_class_groups = classes.groupBy("group").agg(
        max_by("root", "bytes").alias("main"),
        ceil(F.max("bytes") / settings.block_bytes).alias("main_blocks"),
        ceil((F.sum("bytes") - F.max("bytes")) / settings.block_bytes).alias(
            "other_blocks"
        ),
        F.sum("n").alias("n"),
    )
    multi_class_groups = materialize(
        multi_class_groups.filter("other_blocks > 0"), "divided-groups"
    )
    in_main = col("root") == col("main")
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    block = when(in_main, other_blocks + _assign_block(main_blocks, 0)).otherwise(
        _assign_block(other_blocks, 0)
    )
    paired_blocks = F.sequence(
        lit(0), other_blocks + when(in_main, 0).otherwise(main_blocks) - 1
    )
    assignments = (
        salted_join(crowd, multi_class_groups, "group", "n", spread_by="node")
        .join(member_texts.select("node", "text"), "node")
        .withColumn("partner", explode(paired_blocks))
        .withColumn(
            "unit",
            least(block, "partner") * (other_blocks + main_blocks)
            + greatest(block, "partner"),
        )
    )
    return _find_similarity_links(assignments, settings)


def _filter_candidate_nodes(
    texts: DataFrame, n_blocks: int, settings: OrderMinHash
) -> DataFrame:
    """Return each ``node`` of ``texts`` that shares enough shingles with other classes to possibly match one.

    This avoids quadratic work when many documents share boilerplate: those with enough unique text are pruned in
    linear time. Each block's distinct shingles are range-partitioned by hash, and those that occur in multiple
    classes are shuffled back to the block.
    """

    def extract_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sequences = shingle_sequences(
            block["text"].drop_null().combine_chunks(), settings.shingle_words
        )
        return np.concatenate([labelled(seq) for seq in sequences]), np.array(
            [len(seq) for seq in sequences]
        )

    def concat_buffers(buffers: pa.ChunkedArray, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(buffers.drop_null().to_pylist()), dtype)

    def partition_shingles(block: pa.Table) -> Columns:
        shingles, lengths = extract_shingles(block)
        shingles, owners = find_shingle_owners(
            shingles, np.repeat(block["root"].to_numpy(), lengths)
        )
        partition_ids, starts = np.unique(
            (shingles >> 32) * np.uint64(n_blocks) >> 32, return_index=True
        )
        bounds = np.append(starts, len(shingles))
        return {
            "parcel": partition_ids.astype(np.int64),
            "block": pa.repeat(block["block"][0], len(partition_ids)),
            "shingles": as_binaries(shingles, bounds),
            "owners": as_binaries(owners, bounds),
        }

    def find_shared_shingles(partition: pa.Table) -> Columns:
        all_shingles = concat_buffers(partition["shingles"], np.uint64)
        shingles, owners = find_shingle_owners(
            all_shingles, concat_buffers(partition["owners"], np.int64)
        )
        shared_indices = np.flatnonzero(
            owners[np.searchsorted(shingles, all_shingles)] == MULTIPLE_OWNERS
        )
        bounds = (
            np.cumsum([0, *pc.binary_length(partition["shingles"]).to_numpy()])
            // all_shingles.itemsize
        )
        return {
            "block": partition["block"],
            "shared": as_binaries(
                all_shingles[shared_indices], np.searchsorted(shared_indices, bounds)
            ),
        }

    def select_candidates(block: pa.Table) -> Columns:
        shingles, lengths = extract_shingles(block)
        is_shared = np.isin(shingles, concat_buffers(block["shared"], np.uint64))
        shared_counts = np.add.reduceat(
            is_shared, np.cumsum(lengths) - lengths, dtype=np.int64
        )
        return {
            "node": block["node"]
            .drop_null()
            .filter(shared_counts >= min_required_matches(lengths, settings.similarity))
        }

    blocks = texts.select(
        "node", "root", "text", pmod(xxhash64("node"), lit(n_blocks)).alias("block")
    )
    partitions = map_groups(
        blocks,
        ["block"],
        partition_shingles,
        "parcel bigint, block bigint, shingles binary, owners binary",
    )
    shared_shingles = map_groups(
        partitions, ["parcel"], find_shared_shingles, "block bigint, shared binary"
    )
    return map_groups(
        blocks.unionByName(shared_shingles, allowMissingColumns=True),
        ["block"],
        select_candidates,
        "node bigint",
    )
