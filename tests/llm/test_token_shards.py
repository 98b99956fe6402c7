"""Tests for tokenization, Re-Pair compression and token shard files."""

from collections import Counter
from itertools import accumulate, groupby, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokelake.llm.grammar import compress
from spokelake.llm.queries import token_shard_round_trip, tokenizer_path
from spokelake.llm.token_shards import (
    Shard,
    read_manifest,
    read_token_shards,
    read_token_spans,
    write_token_shards,
)
from spokelake.llm.tokens import Encoder
from spokelake.operators.frames import create_local_df
from tests.llm.support import (
    documents,
    unpack_token_ids,
    force_partitions,
    reference_token_ids,
    generate_prose,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import table_rows

END_TOKEN_ID = 2
ROWS = [
    (-5, None),
    (0, ""),
    (1, generate_prose(1, 9000)),
    (2, "same"),
    (2, "same"),
    *((n, generate_prose(n)) for n in range(3, 30)),
    (None, "last"),
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [*"aZ9'sΣİé\u0301.中😀 \t\n\x0b\x0c\r\x1c\x85\xa0\u2003\0", "<|endoftext|>"]
    )
).map("".join)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    path = Path(tokenizer_path()).with_name(name)
    encode = Encoder(path.read_text("utf-8"))
    assert encode.by_word == by_word

    @given(st.lists(st.none() | EDGE_CASE_TEXTS | st.text(), min_size=1, max_size=4))
    @settings(deadline=None)
    def assert_matches_reference(texts):
        ids, offsets = encode(
            pa.array(["sliced off", *texts], pa.string())[1:], END_TOKEN_ID
        )
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
            reference_token_ids(text, END_TOKEN_ID, str(path)) for text in texts
        ]

    assert_matches_reference()


@given(ids=st.lists(st.integers(0, 2), min_size=1, max_size=200), data=st.data())
@settings(deadline=None)
def test_compression_round_trips_arbitrary_ranges(ids, data):
    grammar = compress(np.array(ids), np.array([len(ids)]), min_count=2)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]
    symbols = grammar.sequence.tolist()
    assert (
        max(
            Counter(pair for pair in pairwise(symbols) if pair[0] != pair[1]).values(),
            default=0,
        )
        < 2
    )
    assert max(len(list(run)) for _, run in groupby(symbols)) < 6


def test_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = compress(
        np.array([1, 2, 3, 1, 2, 3, 2, 3, 0]), np.array([9]), min_count=2
    )
    assert (grammar.rules.tolist(), grammar.lengths.tolist()) == (
        [[2, 3], [1, 4]],
        [2, 3],
    )
    assert grammar.sequence.tolist() == [5, 5, 4, 0]


def test_duplicates_compress_to_one_symbol_each_without_crossing_document_boundaries():
    document = np.random.default_rng(0).permutation(5000)
    grammar = compress(np.tile(document, 8), np.arange(1, 9) * 5000, min_count=4)
    assert len(grammar.sequence) == 8 and grammar.lengths.max() == 5000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "a folder")
    with force_partitions(spark):
        write_token_shards(
            documents(reversed(ROWS)),
            path,
            tokenizer_path(),
            END_TOKEN_ID,
            shard_tokens=700,
        )
    return path


def test_edge_case_rows_round_trip_in_order(spark, folder):
    actual = sorted(
        read_token_shards(spark, folder).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, reference_token_ids(text, END_TOKEN_ID)) for doc_id, text in ROWS
    ]
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == expected
    assert [row.start for row in actual] == list(
        accumulate((len(ids) for _, ids in expected[:-1]), initial=0)
    )
    shards = read_manifest(spark, folder).collect()
    assert len(shards) > 5
    assert sum(shard.bytes for shard in shards) < 1.5 * sum(
        shard.n_tokens for shard in shards
    )


def test_reads_spans_across_documents_and_shards(spark, folder):
    stream = [
        token for _, text in ROWS for token in reference_token_ids(text, END_TOKEN_ID)
    ]
    valid_spans = [(0, 1), (7, 40), (len(stream) - 3000, 2500), (len(stream) - 2, 10)]
    spans_df = create_local_df(
        spark,
        "start bigint, length bigint",
        [*valid_spans, (7, 40), (len(stream), 5), (3, 0), (None, 1)],
    )
    actual = {
        (row.start, row.length): unpack_token_ids(row.ids)
        for row in read_token_spans(spans_df, folder).collect()
    }
    assert actual == {
        (start, length): stream[start : start + length] for start, length in valid_spans
    }


def test_detects_corrupt_shard(folder, tmp_path):
    # Flip one bit to simulate corruption.
    content = bytearray(next(Path(folder).glob("*.repair")).read_bytes())
    content[-9] ^= 1
    (tmp_path / "damaged").write_bytes(content)
    with pytest.raises(ValueError, match="damaged"):
        Shard.load(f"file:{tmp_path}/damaged")


def test_handles_empty_input_and_rejects_existing_output_directory(spark, tmp_path):
    path = str(tmp_path / "shards")
    assert write_token_shards(
        documents([]), path, tokenizer_path(), END_TOKEN_ID
    ).isEmpty()
    assert read_token_shards(spark, path).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(documents([]), path, tokenizer_path(), END_TOKEN_ID)


def test_sample_corpus_round_trips(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], reference_token_ids(row["text"], END_TOKEN_ID))
        for row in table_rows(sample_dir, "documents")
    )
    starts = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(rows, starts)
    ]
    assert_same_rows(token_shard_round_trip(spark, sample_dir), expected)


def test_round_trip_runs_on_cluster_with_shared_mount(cluster, tmp_path):
    documents([(2, "two words"), (1, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    ids = np.array(reference_token_ids("two words", END_TOKEN_ID), "<u4")
    expected = [(1, 0, 1, crc32(ids[-1:])), (2, 1, len(ids), crc32(ids))]
    assert_same_rows(token_shard_round_trip(cluster, str(tmp_path)), expected)
