"""Tests for quality rules against a pure-Python reference and labelled data. The low-quality texts are synthetic."""

import math
import re
from collections import Counter
from random import Random

import pytest

from spokelake.llm.quality import (
    LanguageReference,
    QualityRules,
    assess_quality,
    drop_low_quality,
)
from spokelake.llm.queries import document_quality
from tests.llm.support import (
    assert_no_python_in_plan,
    documents,
    generate_prose,
    settings,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import table_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def distance(p, q):
    return math.sqrt(
        sum(
            x / 2 * math.log2(2 * x / (a + b))
            for a, b in zip(p, q)
            for x in (a, b)
            if x
        )
    )


def generate_foreign_prose(seed, language_id):
    """Generate clean text in a synthetic language. Each has its own caseless alphabet, so vocabularies are disjoint."""
    alphabet = {ord("a") + n: 0x4E00 + 26 * language_id + n for n in range(26)}
    return generate_prose(seed).lower().translate(alphabet)


def test_base_counts_match_reference_for_edge_case_texts(spark, capsys):
    rng = Random(1)
    parts = [
        "a",
        "a",
        "b",
        "A",
        "#",
        "<é>",
        "😀",
        "\xa0",
        "\x1c",
        *"    \n\n\r\t\x0b\x0c",
    ]
    texts = [
        None,
        "",
        " \n",
        "a",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_prose(1, 70_000) + " x y z" * 2,
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(300)]
    assessed_df = assess_quality(documents(enumerate(texts)))
    assert_same_rows(
        assessed_df.select(*BASE_COLUMNS),
        [(n, *reference_base_counts(text)) for n, text in enumerate(texts)],
    )
    assert_no_python_in_plan(assessed_df, capsys)


def test_distances_use_supplied_references_and_respect_minimum_lengths(spark):
    char_distribution = [0.1, 0, 0, 0.1, 0.8, 0]
    references = [
        LanguageReference("de", char_distribution, ["der"], [0.5, 0.5]),
        LanguageReference("en", char_distribution, ["the", "of"], [0.3, 0.2, 0.5]),
    ]
    docs_df = documents(
        [
            (1, "The cat, the 7 #"),
            (2, "# $ %"),
            (3, " ".join(f"#{n}" for n in range(60))),
        ]
    )
    english_row, short_row, long_row = (
        assess_quality(docs_df, QualityRules(min_words=0), references)
        .orderBy("doc_id")
        .collect()
    )
    assert english_row.reference_lang == "en"
    assert english_row.word_distance == pytest.approx(
        distance([2 / 3, 0, 1 / 3], [0.3, 0.2, 0.5])
    )
    assert english_row.char_distance == pytest.approx(
        distance([n / 12 for n in (1, 0, 1, 1, 8, 1)], char_distribution)
    )
    assert (short_row.char_distance, short_row.word_distance, short_row.kept) == (
        pytest.approx(1),
        None,
        True,
    )
    assert (long_row.char_distance, long_row.kept) == (pytest.approx(1), False)


def test_drops_low_quality_and_keeps_clean_documents(spark):
    clean_rows = [
        (n, generate_prose(n, 60 + 10 * n, lang), lang)
        for n in range(30)
        for lang in ("en", "de")
    ]
    clean_rows += [
        (None, generate_prose("a"), None),
        (40, generate_prose("b", 400, "de"), "en"),
        *[(41, generate_prose("c"), "rare")] * 2,
    ]
    words = generate_prose("junk", 600).split()
    low_quality_texts = [
        " ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(word for word in words if len(word) > 5),
    ]
    low_quality_texts += [
        " ".join(map(str, range(300))),
        "buy now " * 100,
        "too short",
        "",
        None,
    ]
    docs_df = documents(
        [*clean_rows, *enumerate(low_quality_texts), (None, low_quality_texts[0])]
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text", "lang"), clean_rows)


@pytest.mark.parametrize(("n_docs", "reference_lang"), [(9, None), (10, "rare")])
def test_keeps_clean_documents_in_rare_language(spark, n_docs, reference_lang):
    clean_rows = [(n, generate_prose(n), "en") for n in range(30)]
    clean_rows += [
        (100 + n, generate_foreign_prose(n, 0), "rare") for n in range(1, n_docs)
    ]
    docs_df = documents(
        [
            *clean_rows,
            (100, generate_foreign_prose(0, 0)[:40], "rare"),
            (50, generate_prose(50).upper(), None),
        ]
    )
    assert_same_rows(
        drop_low_quality(docs_df).select("doc_id", "text", "lang"), clean_rows
    )
    assert {
        row.reference_lang
        for row in assess_quality(docs_df).collect()
        if row.doc_id >= 100
    } == {reference_lang}


@pytest.mark.parametrize("small", [True, False], ids=["broadcast", "shuffled"])
def test_scores_many_languages_against_their_own_references(spark, monkeypatch, small):
    if not small:
        monkeypatch.setattr("spokelake.operators.frames.BROADCAST_BYTES", 0)
        monkeypatch.setattr("spokelake.llm.quality._LISTED_WORDS", 0)
        monkeypatch.setattr("spokelake.llm.quality._BLOCK_BYTES", 20_000)
    clean_rows = [
        (n, generate_foreign_prose(n, n // 10), f"x{n // 10:03}") for n in range(2100)
    ]
    mislabelled_rows = [
        (-1, generate_foreign_prose("a", 209), "x000"),
        *[(None, generate_foreign_prose("b", 209), None)] * 2,
    ]
    low_quality_row = (
        -2,
        generate_foreign_prose("c", 209).replace(" ", "$$$ "),
        "x209",
    )
    expected = [(n, lang, True) for n, _, lang in clean_rows] + [
        (n, "x209", True) for n, _, _ in mislabelled_rows
    ]
    with settings(spark, autoBroadcastJoinThreshold=-1):
        assessed_df = assess_quality(
            documents([*clean_rows, *mislabelled_rows, low_quality_row])
        ).select("doc_id", "reference_lang", "kept")
        assert_same_rows(assessed_df, [*expected, (-2, "x209", False)])


def test_filters_language_with_only_low_quality_documents(spark):
    clean_rows = [(n, generate_prose(n), "en") for n in range(30)]
    low_quality_rows = [
        (
            n,
            (
                generate_prose(n).upper()
                if n % 2
                else generate_prose(n).replace(" ", "$$$ ")
            ),
            "xx",
        )
        for n in range(30, 40)
    ]
    assert_same_rows(
        drop_low_quality(documents([*clean_rows, *low_quality_rows])).select(
            "doc_id", "text", "lang"
        ),
        clean_rows,
    )


def test_rejects_duplicate_language_references(spark):
    with pytest.raises(ValueError, match="only one reference"):
        assess_quality(
            documents([]),
            references=[
                LanguageReference("en", [0, 0, 0, 0, 1, 0], ["the"], [0.1, 0.9])
            ]
            * 2,
        )


def test_falls_back_to_base_rules_without_references(spark):
    assessed_df = assess_quality(documents([(1, generate_prose(1)), (2, "short")]))
    assert_same_rows(
        assessed_df.select("kept", "char_distance", "word_distance"),
        [(True, None, None), (False, None, None)],
    )
    assert drop_low_quality(documents([])).isEmpty()


def test_sample_corpus_assessment_matches_labels(spark, sample_dir):
    assessments_by_id = {
        row.doc_id: row for row in document_quality(spark, sample_dir).collect()
    }
    for row in table_rows(sample_dir, "documents"):
        assert assessments_by_id[row["doc_id"]][1:7] == reference_base_counts(
            row["text"]
        )
    labelled_rows = [
        (row["quality"], assessments_by_id[row["doc_id"]])
        for row in table_rows(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
