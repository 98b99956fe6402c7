"""Test the pipeline on a small corpus with injected defects. The secret in it is a dummy value."""

from collections import Counter

import corpus_pipeline
from spokelake.operators.frames import create_local_df
from spokelake.session import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    replace_words,
    unpack_token_ids,
    reference_token_ids,
    generate_prose,
)

SCHEMA = f"{DOCUMENTS_SCHEMA}, n_chars bigint"


def test_each_stage_produces_expected_output(spark):
    valid_texts = {doc_id: generate_prose(doc_id, 200) for doc_id in range(40)} | {
        40: f"{generate_prose(40)} password = made-up-123"
    }
    defective_texts = {
        50: None,
        51: "$$$ ".join(generate_prose(51).split()),
        60: valid_texts[0],
        61: replace_words(valid_texts[1], 20, 90),
    }
    rows = [
        (
            doc_id,
            text,
            "en",
            "small" if 36 <= doc_id <= 40 else "large",
            text and len(text),
        )
        for doc_id, text in (valid_texts | defective_texts).items()
    ]
    docs = create_local_df(spark, SCHEMA, rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema.toDDL() == create_local_df(spark, SCHEMA).schema.toDDL()
        docs = materialize(stage(spark, docs, "unused"), name)
        stage_outputs[name] = docs.collect()

    assert sorted(row.doc_id for row in stage_outputs["quality"]) == [
        *valid_texts,
        60,
        61,
    ]
    assert sorted(row.doc_id for row in stage_outputs["near_dedup"]) == list(
        valid_texts
    )
    redacted_texts = valid_texts | {40: f"{generate_prose(40)} password = [REDACTED]"}
    assert {
        row.doc_id: (row.text, row.n_chars) for row in stage_outputs["secrets"]
    } == {doc_id: (text, len(text)) for doc_id, text in redacted_texts.items()}
    copy_counts = Counter(row.doc_id for row in stage_outputs["mixing"])
    assert all(copy_counts[doc_id] == 3 for doc_id in range(36, 41)) and {
        copy_counts[doc_id] for doc_id in range(36)
    } == {0, 1}
    packed_token_counts = Counter(
        (row.doc_id, token)
        for row in stage_outputs["packing"]
        for token in unpack_token_ids(row.ids)
    )
    assert packed_token_counts == Counter(
        (doc_id, token)
        for doc_id in copy_counts.elements()
        for token in reference_token_ids(redacted_texts[doc_id], 1)
    )


def test_returns_empty_output_when_no_documents_are_valid(spark, tmp_path):
    create_local_df(
        spark, SCHEMA, [(None,) * 5, (1, "", "en", "web", 0)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
