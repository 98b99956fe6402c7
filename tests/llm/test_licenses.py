"""Tests for the license classifier, using synthetic notices worded differently from the training data."""

import pytest

from spokelake.llm.license_notices import UNKNOWN, labelled_examples
from spokelake.llm.licenses import (
    classify_paragraphs,
    scan_licenses,
    train_license_model,
)
from tests.llm.support import assert_no_python_in_plan, documents, generate_prose
from tests.support.compare import assert_same_rows
from tests.support.tables import table_rows

HELD_OUT = {
    "This project is licensed under the MIT licence; see the file COPYING.": "MIT",
    "// Permission is hereby granted, free of charge, to any person obtaining\n// a copy of this software "
    "and associated documentation files": "MIT",
    "(c) 2019 Example Inc. All rights reserved. Licensed under the Apache License, Version 2.0": "Apache",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    "Our plugin is released under the GNU General Public License version 2 or later.": "GPL",
    "Foo is distributed under the terms of the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Code released under the BSD 3-clause license.": "BSD",
    "Text is available under a Creative Commons Attribution-ShareAlike 4.0 License.": "CC-BY-SA",
    "Photo by A. Person, licensed under CC BY 4.0": "CC-BY",
    "These slides are licensed under CC BY-NC-SA 4.0!": "CC-BY-NC",
    "© 2021 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "She studied at MIT and later got her pilot's license.": UNKNOWN,
    "An Apache helicopter flew under the bridge.": UNKNOWN,
    "Civil rights were long reserved to owners of land.": UNKNOWN,
    "Licensed under the Example Community License, Version 7.": UNKNOWN,
    "The general public was not told about the release.": UNKNOWN,
    generate_prose(1, 500, "de"): UNKNOWN,
}
SAMPLE_LINES = {
    "Apache": "Apache License",
    "CC-BY-NC": "CC BY-NC",
    "GPL": "GNU General Public License",
    "MIT": "MIT License",
    "proprietary": "All rights reserved",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def test_classifies_held_out_notices(model):
    assert not HELD_OUT.keys() & {text for text, _ in labelled_examples()}
    predictions = dict(
        scan_licenses(documents(enumerate(HELD_OUT)), model)
        .select("doc_id", "license")
        .collect()
    )
    assert {
        text: predictions[doc_id] for doc_id, text in enumerate(HELD_OUT)
    } == HELD_OUT


def test_model_is_sparse_and_calibrated(model):
    weights = [weight for row in model.weights for weight in row]
    assert weights.count(0) > 0.7 * len(weights)
    unseen_examples = sorted(set(labelled_examples(seed=1)) - set(labelled_examples()))
    paragraphs = classify_paragraphs(
        documents(enumerate(text for text, _ in unseen_examples)), model
    ).collect()
    accepted = [row for row in paragraphs if row.family != UNKNOWN]
    true_positives = sum(
        row.family == unseen_examples[row.doc_id][1] for row in accepted
    )
    assert true_positives > 0.95 * sum(
        family != UNKNOWN for _, family in unseen_examples
    )
    assert true_positives == pytest.approx(
        sum(row.probability for row in accepted), rel=0.02
    )
    false_positives = sum(unseen_examples[row.doc_id][1] == UNKNOWN for row in accepted)
    assert false_positives < 0.04 * sum(
        family == UNKNOWN for _, family in unseen_examples
    )


def test_prediction_requires_template_match(model):
    (result,) = scan_licenses(
        documents([(1, "GNU Affero General Public License")]), model, 0.9
    ).collect()
    assert (result.license, result.n_unconfirmed) == (UNKNOWN, 1)


def test_generic_license_wording_is_not_confirmed(model):
    texts = [
        "Distributed under the terms of the License.",
        "This work is licensed under this License.",
    ]
    assert (
        classify_paragraphs(documents(enumerate(texts)), model)
        .filter("confirmed")
        .isEmpty()
    )


def test_selects_first_open_license_as_declared_license(model):
    text = "All rights reserved.\nCode released under the BSD 3-clause license.\nSPDX-License-Identifier: GPL-2.0-only"
    (result,) = scan_licenses(documents([(1, text)]), model).collect()
    assert (result.license, result.paragraph, result.licenses) == (
        "BSD",
        1,
        "BSD,GPL,proprietary",
    )


def test_handles_edge_case_rows(model, capsys):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_prose(1, 60_000)}\n{notice}"),
        (4, f"{notice}\n{notice}"),
        (4, f"{notice}\n{notice}"),
    ]
    rows += [(None, notice), (None, "All rights reserved.")]
    scanned_df = scan_licenses(documents(rows), model)
    expected = [
        (1, None, ""),
        (2, None, ""),
        (3, 1, "MIT"),
        (4, 0, "MIT"),
        (None, 0, "MIT,proprietary"),
    ]
    assert_same_rows(scanned_df.select("doc_id", "paragraph", "licenses"), expected)
    assert_no_python_in_plan(scanned_df, capsys)
    assert scan_licenses(documents([]), model).isEmpty()


def test_detects_expected_licenses_in_sample_corpus(spark, sample_dir, model):
    expected = [
        (
            row["doc_id"],
            ",".join(
                family for family, line in SAMPLE_LINES.items() if line in row["text"]
            ),
        )
        for row in table_rows(sample_dir, "documents")
    ]
    scanned_df = scan_licenses(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), model
    )
    assert_same_rows(scanned_df.select("doc_id", "licenses"), expected)
