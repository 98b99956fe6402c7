"""Tests for sequence packing in Hilbert curve order."""

import tracemalloc
from collections import Counter
from itertools import accumulate, pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spokelake.llm import tokens
from spokelake.llm.batches import BATCH_BYTES
from spokelake.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from spokelake.llm.queries import tokenizer_path
from spokelake.operators import frames
from tests.llm.support import (
    documents,
    unpack_token_ids,
    force_partitions,
    reference_token_ids,
    generate_prose,
)

END, LENGTH = 1, 64
ROWS = [
    (1, None),
    (2, ""),
    (None, "no id"),
    (3, generate_prose(0, 5000)),
    *[(4, generate_prose(1))] * 3,
    *((n, generate_prose(n, n)) for n in range(5, 60)),
]


def collect_sorted(chunks_df):
    return sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_edge_case_rows_losslessly_into_full_sequences(spark, monkeypatch):
    packed_df = pack_documents(documents(ROWS), tokenizer_path(), END, LENGTH)
    chunks, reconstructed = collect_sorted(packed_df), []
    for chunk in chunks:
        reconstructed += [(chunk.doc_id, chunk.doc_tokens, [])] * (chunk.start == 0)
        assert (chunk.start, chunk.length) == (
            len(reconstructed[-1][2]),
            len(unpack_token_ids(chunk.ids)),
        )
        reconstructed[-1][2].extend(unpack_token_ids(chunk.ids))
    expected = Counter(
        (doc_id, len(ids := reference_token_ids(text, END)), *ids)
        for doc_id, text in ROWS
    )
    assert (
        Counter((doc_id, total, *ids) for doc_id, total, ids in reconstructed)
        == expected
    )
    positions = accumulate((chunk.length for chunk in chunks), initial=0)
    assert all(
        (chunk.sequence_id, chunk.offset) == divmod(position, LENGTH)
        for chunk, position in zip(chunks, positions)
    )
    assert all(chunk.offset + chunk.length <= LENGTH for chunk in chunks)
    assert all(
        previous.curve_key <= current.curve_key
        for previous, current in pairwise(chunks)
    )

    stream = [token for *_, ids in reconstructed for token in ids]
    sequences = (
        assemble_sequences(packed_df, 7, LENGTH).orderBy("sequence_id").collect()
    )
    assert [
        token for row in sequences for token in unpack_token_ids(row.ids)
    ] == stream + [7] * (-len(stream) % LENGTH)

    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    with force_partitions(spark):
        assert (
            collect_sorted(
                pack_documents(documents(reversed(ROWS)), tokenizer_path(), END, LENGTH)
            )
            == chunks
        )


def test_groups_documents_by_topic_and_spreads_duplicates_across_passes(spark):
    rng = Random(1)
    topics = [
        ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)]
        for _ in range(8)
    ]
    rows = [(n, " ".join(rng.choices(topics[n % 8], k=150))) for n in range(400)]
    chunks = collect_sorted(
        pack_documents(documents(2 * rows), tokenizer_path(), END, passes=2)
    )
    order = [chunk.doc_id for chunk in chunks if chunk.start == 0]
    assert order[:400] == order[400:]
    # In a random order, only one in eight adjacent pairs would share a topic.
    assert (
        np.mean([previous % 8 == current % 8 for previous, current in pairwise(order)])
        > 0.6
    )


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_documents(documents([]), tokenizer_path(), END), 0
    ).isEmpty()


def test_arrow_batches_stay_within_byte_limit(spark, monkeypatch):
    docs_df = spark.range(0, 4000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 1000) AS text"
    )
    row_count = spark.sparkContext.accumulator(0)
    oversized_batch_count = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs_df).mapInArrow
    original_conf = spark.conf.getAll

    def spy_map_in_arrow(df, func, schema):
        def record_batch_metrics(batch):
            row_count.add(batch.num_rows)
            oversized_batch_count.add(int(batch.nbytes > BATCH_BYTES))
            return batch

        return map_in_arrow(
            df, lambda batches: func(map(record_batch_metrics, batches)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    pack_documents(docs_df, tokenizer_path(), END)
    assert (row_count.value, oversized_batch_count.value) == (4000, 0)
    assert spark.conf.getAll == original_conf


def test_word_cache_has_low_memory_overhead():
    encode = tokens.Encoder(Path(tokenizer_path()).read_text("utf-8"))
    words = pa.array(map("".join, product("abcdefghij", repeat=5)))
    encode(words[:1], END)
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encode(words, END)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 40 * len(words)


@pytest.mark.parametrize("room", [0, 2000, 1 << 20])
def test_token_ids_are_independent_of_cache_size(monkeypatch, room):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", room)
    encode = tokens.Encoder(Path(tokenizer_path()).read_text("utf-8"))
    for text in (generate_prose(n % 150, 12) for n in range(200)):
        assert encode(pa.array([text]), END).ids.tolist() == reference_token_ids(
            text, END
        )
