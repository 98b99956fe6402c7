"""Tests for Order MinHash and banded alignment against a brute-force pairwise reference."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokelake.llm import near_duplicates
from spokelake.llm.alignment import banded_distance, within_edit_distance
from spokelake.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from spokelake.llm.shingles import (
    hash_functions,
    order_minhash,
    shingle_sequences,
    spanning_links,
)
from tests.llm.support import (
    documents,
    replace_words,
    generate_prose,
    reference_connected_components,
)
from tests.support.compare import assert_same_rows

SHORT_SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def edit_distance(a, b):
    row = np.arange(len(b) + 1)
    steps = np.arange(len(b) + 1)
    b = np.array(b)
    for i, item in enumerate(a, start=1):
        row = np.concatenate([[i], np.minimum(row[:-1] + (b != item), row[1:] + 1)])
        row = np.minimum.accumulate(row - steps) + steps
    return row[-1]


def are_similar(a, b):
    max_length = max(len(a), len(b))
    return (
        5 * (Counter(a) & Counter(b)).total() >= 4 * max_length
        and 5 * edit_distance(a, b) <= max_length
    )


def reference_clusters(texts):
    word_lists = [text.lower().split() for text in texts]
    shingles = [
        [hash(tuple(words[i : i + 5])) for i in range(max(1, len(words) - 4))]
        for words in word_lists
    ]
    return reference_connected_components(
        range(len(texts)), lambda a, b: are_similar(shingles[a], shingles[b])
    )


@given(SHORT_SEQUENCES, SHORT_SEQUENCES, st.integers(0, 10))
def test_banded_distance_matches_edit_distance_within_limit(a, b, limit):
    distance = edit_distance(a, b)
    assert banded_distance(a, b, limit) == (distance if distance <= limit else None)


def test_band_widens_for_long_sequences():
    a = list(range(5000))
    assert within_edit_distance(a, [*a[400:], *range(-400, 0)], 800)
    assert not within_edit_distance(a, [*a[400:], *range(-400, 0)], 799)


def test_minhash_keys_are_sensitive_to_order_and_repetition():
    def collision_rate(*texts):
        a, b = (
            order_minhash(shingles, hash_functions(2000, 0), 4)
            for shingles in shingle_sequences(pa.array(texts), 5)
        )
        return (a == b).mean()

    first = generate_prose(1, 500)
    second = generate_prose(2, 500)
    text = f"{first} {second}"
    assert collision_rate(
        text, replace_words(text, *range(50, 1000, 100))
    ) == pytest.approx((946 / 1046) ** 4, abs=0.05)
    assert collision_rate(text, f"{second} {first}") == pytest.approx(
        2 * 0.5**4, abs=0.05
    )
    assert collision_rate(first, f"{first} {first}") == pytest.approx(0.5**4, abs=0.05)


@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 1), min_size=4, max_size=7), st.integers(0, 8)
        ),
        min_size=1,
        max_size=12,
    )
)
@settings(deadline=None)
def test_spanning_links_match_brute_force_components(rows):
    sequences, classes = zip(*rows)
    links = set(
        spanning_links(
            [np.array(sequence, np.uint64) for sequence in sequences],
            np.array(classes),
            0.8,
        )
    )

    def find_components(is_linked):
        return reference_connected_components(
            range(len(rows)), lambda a, b: classes[a] == classes[b] or is_linked(a, b)
        )

    assert len(links) < len(rows)
    expected = find_components(lambda a, b: are_similar(sequences[a], sequences[b]))
    assert find_components(lambda a, b: {(a, b), (b, a)} & links) == expected


def test_oversized_buckets_preserve_links_across_blocks(spark, monkeypatch):
    rng = Random(1)
    base = generate_prose("base", 100)
    passage = generate_prose("passage", 64)
    texts = [
        replace_words(base, *rng.sample(range(100), rng.randint(1, 5)), mark=n)
        for n in range(60)
    ]
    # Add near-duplicate pairs within a large group of texts that otherwise share only one passage.
    originals = [f"{passage} {generate_prose(n, 36)}" for n in range(40)]
    texts += [*originals, *(replace_words(text, 70, 78, 86, 96) for text in originals)]
    cross_block_links = []

    def capture_links(*args, links_across_blocks=near_duplicates._links_across_blocks):
        links_df = links_across_blocks(*args)
        cross_block_links.extend(links_df.collect())
        return links_df

    monkeypatch.setattr(near_duplicates, "_links_across_blocks", capture_links)
    clusters_df = near_duplicate_classes(
        documents(enumerate(texts)), OrderMinHash(keys=7, picks=1, block_bytes=12_000)
    )
    expected = reference_clusters(texts)
    sizes = Counter(expected.values())
    assert cross_block_links and 1 < len(sizes) < 80
    assert_same_rows(
        clusters_df.drop("text_key"),
        [(n, root, sizes[root], n == root) for n, root in expected.items()],
    )


def test_candidate_filter_drops_texts_sharing_only_a_passage_with_other_clusters(spark):
    texts = [
        f"{generate_prose('passage', 60)} {generate_prose(n // 2, 40)}"
        for n in range(200)
    ]
    # Each text appears twice. Every duplicate pair except the first is already in the same cluster.
    nodes_df = documents(enumerate(texts)).selectExpr(
        "doc_id AS node", "if(doc_id < 2, doc_id, doc_id | 1) AS root", "text"
    )
    assert_same_rows(
        near_duplicates._filter_candidate_nodes(nodes_df, 7, OrderMinHash()),
        [(0,), (1,)],
    )


def test_handles_edge_case_rows(spark):
    text = generate_prose(1)
    long_text = generate_prose(2, 60_000)
    other_text = generate_prose(3)
    halves = generate_prose(4), generate_prose(5)
    expected = [
        (1, None),
        (4, text),
        (6, long_text),
        (8, "two words"),
        (10, "two other words"),
        (11, other_text),
        (11, generate_prose(6)),
    ]
    expected += [
        (12, " ".join(halves)),
        (13, " ".join(reversed(halves))),
        (None, generate_prose(7)),
    ]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, replace_words(text, 9)),
        (None, text.upper()),
        (7, replace_words(long_text, 5, 59_000)),
    ]
    docs_df = documents(
        [
            *duplicates,
            (9, "Two\twords"),
            (11, other_text),
            (11, other_text, "de", None),
            *expected,
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents([])).isEmpty()
