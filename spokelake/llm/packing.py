"""Pack documents into training sequences in Hilbert curve order, so that similar documents share a sequence.

Each document's distinct tokens are randomly projected to a low-dimensional vector, and the Hilbert curve gives a
locality-preserving sort order. Documents are concatenated in that order and split into sequences, so only the last
sequence can be partially filled. ``ids`` holds little-endian unsigned 32-bit integers in a single binary value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from spokelake.llm.batches import Columns, as_binaries, map_batches, small_transfers
from spokelake.llm.corpus import as_decision_lookup, select_id_and_text
from spokelake.llm.tokens import ID_TYPE, Tokens, task_encoder
from spokelake.operators.prefix_sums import with_prefix_sum
from spokelake.session import materialize

_KEY_BITS = 62
_CURVE_ORDER = ["curve_key", "doc_id", "tie", "row"]
# With this slope, the logistic function approximates the standard normal CDF to within 0.01.
_NORMAL_SLOPE = 1.702


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``cells``, with ``bits`` per coordinate (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys, parity = np.zeros((2, len(cells)), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


def _grid_cells(tokens: Tokens, dimensions: int, bits: int, seed: int) -> np.ndarray:
    """Randomly project each document's token set, as a unit vector, and quantize it to evenly populated grid cells."""
    ids, offsets = tokens
    n_docs = len(offsets) - 1
    doc_token_keys = np.sort(np.repeat(np.arange(n_docs) << 32, np.diff(offsets)) | ids)
    doc_token_keys = doc_token_keys[np.diff(doc_token_keys, prepend=-1) > 0]
    starts = np.searchsorted(doc_token_keys, np.arange(n_docs + 1) << 32)
    # The leading rows of a seeded matrix do not depend on its row count, so the projection is the same in every batch.
    signs = np.where(
        np.random.default_rng(seed).random((int(ids.max()) + 1, dimensions)) < 0.5,
        -1,
        1,
    ).astype(np.int32)
    points = (
        np.add.reduceat(signs[doc_token_keys & 0xFFFFFFFF], starts[:-1])
        / np.sqrt(np.diff(starts))[:, None]
    )
    return ((1 + np.tanh(points * _NORMAL_SLOPE / 2)) / 2 * ((1 << bits) - 1)).astype(
        np.int64
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
    passes: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it into pieces that fill sequences of ``sequence_length``.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``curve_key``. Texts are tokenized once. Only keys and
    lengths are range-sorted, and the result does not depend on the partitioning.

    Null or empty texts produce only ``end_id``, and long texts span multiple sequences. Equal keys are ordered by
    id, nulls first, so heavily duplicated texts are still distributed across tasks. Every row is packed, with
    duplicates adjacent. With multiple ``passes``, rows are assigned round-robin to that many traversals of the curve,
    which keeps up to that many copies of a document in separate sequences. Empty input returns no rows.
    """
    if min(sequence_length, passes) < 1 or not 2 <= dimensions <= _KEY_BITS // 2:
        raise ValueError(
            f"Length and passes must be positive, and the curve needs 2 to {_KEY_BITS // 2} dimensions."
        )
    encode = task_encoder(docs.sparkSession, tokenizer_path, end_id)
    bits = _KEY_BITS // dimensions

    def tokenize_and_index(batch: pa.RecordBatch) -> Columns:
        tokens = encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "curve_key": hilbert_keys(
                _grid_cells(tokens, dimensions, bits, seed), bits
            ),
            "doc_tokens": np.diff(tokens.offsets),
            "ids": as_binaries(*tokens),
        }

    indexed = map_batches(
        select_id_and_text(docs),
        tokenize_and_index,
        "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary",
    )
    # Row ids are used only after materialization, so task retries cannot change them.
    with_row_ids = indexed.withColumns(
        {"row": monotonically_increasing_id(), "tie": xxhash64("ids")}
    )
    with small_transfers(docs.sparkSession):
        tokenized = materialize(with_row_ids, "tokens", compression="zstd")
    ordering = tokenized.select(*_CURVE_ORDER, "doc_tokens", lit(0).alias("trip"))
    if passes > 1:
        ordering = with_prefix_sum(ordering, "rank", lit(1), _CURVE_ORDER).withColumn(
            "trip", col("rank") % passes
        )
    ordering = with_prefix_sum(
        ordering, "position", col("doc_tokens"), ["trip", *_CURVE_ORDER]
    )
    return _split_at_sequence_boundaries(
        tokenized.join(
            as_decision_lookup(ordering.select("row", "position"), "positions"), "row"
        ),
        sequence_length,
    )


def _split_at_sequence_boundaries(docs: DataFrame, sequence_length: int) -> DataFrame:
    """Split documents at sequence boundaries, given their start ``position`` in the global token stream."""
    position = col("position")
    sequence_start = col("sequence_id") * sequence_length
    sequence_ids = f"sequence(position div {sequence_length}, (position + doc_tokens - 1) div {sequence_length})"
    piece_start = greatest(position, sequence_start)
    doc_offset = piece_start - position
    length = (
        least(position + col("doc_tokens"), sequence_start + sequence_length)
        - piece_start
    )
    ids = col("ids").substr(
        (doc_offset * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    return docs.withColumn("sequence_id", explode(expr(sequence_ids))).select(
        "doc_id",
        doc_offset.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        "curve_key",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id``, with fully padded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id")))
    concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    pad_bytes = np.array(pad_id, ID_TYPE).tobytes()
    return pieces.groupBy("sequence_id").agg(
        rpad(
            concatenated_ids, sequence_length * ID_TYPE.itemsize, lit(pad_bytes)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
        F.sum("length").alias("n_tokens"),
    )
