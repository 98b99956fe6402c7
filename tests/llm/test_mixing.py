"""Tests for weighted mixing of data sources."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from spokelake.llm.mixing import mix_sources, plan_mix
from tests.llm.support import assert_no_python_in_plan, documents, force_partitions

SOURCE_SIZES = {"Z": 900, "a": 10, "b": 40, "é": 300, "ｚ": 200, "😀": 100, None: 200}
ROWS = [
    (1000 * source_index + n, "word " * (n % 9), "en", source)
    for source_index, source in enumerate(SOURCE_SIZES)
    for n in range(SOURCE_SIZES[source])
]


def reference_targets(sizes, weights):
    """Allocate the budget by weight, redistributing any excess until no source exceeds three epochs."""
    capped = {}
    while True:
        remaining_budget, remaining_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[key] for key in sizes.keys() - capped)
        targets = {
            key: remaining_budget * weights[key] / remaining_weight
            for key in sizes.keys() - capped
        }
        if not (
            newly_capped := {
                key: 3 * sizes[key] for key in targets if targets[key] > 3 * sizes[key]
            }
        ):
            return targets | capped
        capped |= newly_capped


def test_plan_meets_targets_using_full_epochs_and_is_deterministic(spark, capsys):
    with force_partitions(spark):
        plan_df = plan_mix(documents(ROWS), (1, 2, 3))
        plan = plan_df.collect()
    sizes = {
        source: sum(n % 9 for n in range(count))
        for source, count in SOURCE_SIZES.items()
    }
    targets = reference_targets(
        sizes,
        {
            source: source_index % 3 + 1
            for source_index, source in enumerate(SOURCE_SIZES)
        },
    )
    assert len(plan) == len(ROWS) and targets["a"] == 3 * sizes["a"]
    for source, target in targets.items():
        source_rows, epochs = [
            row for row in plan if row.source == source
        ], target // sizes[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 4
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}
    assert sorted(plan) == sorted(
        plan_mix(documents(reversed(ROWS)), (1, 2, 3)).collect()
    )
    assert_no_python_in_plan(plan_df, capsys)


def test_sampling_probabilities_follow_quality_weights(spark):
    docs_df = documents(
        (n, "word", ("1", "4", "NaN", None, "-1")[n % 5]) for n in range(20_000)
    )
    mixed_df = mix_sources(
        docs_df, {"web": 1}, share=0.1, quality=col("lang").cast("double")
    )
    sample_counts = Counter(row.lang for row in mixed_df.collect())
    assert sample_counts.keys() == {"1", "4"} and sample_counts.total() == 2000
    # With exponential sampling keys, the unsampled fraction at weight 4 is the fourth power of that at weight 1.
    assert 1 - sample_counts["4"] / 4000 == pytest.approx(
        (1 - sample_counts["1"] / 4000) ** 4, abs=0.05
    )


@pytest.mark.parametrize("share", [0.2, 0.5, 1.9])
def test_meets_budget_when_cutoff_falls_inside_long_document(spark, share):
    sizes = [400, *[4] * 150, 0, 0]
    rows = [
        (1000 * s + n, "word " * size, "en", f"source {s}")
        for s in range(12)
        for n, size in enumerate(sizes)
    ]
    source_totals = (
        plan_mix(documents(rows), (1,), share=share)
        .groupBy("source")
        .sum("taken")
        .collect()
    )
    assert len(source_totals) == 12 and all(
        abs(word_count - share * sum(sizes)) <= 2 for _, word_count in source_totals
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        (None, "x " * 100_000, "en", "a"),
        (3, "y", "en", None),
    ]
    rows += [
        (3, "z", "en", None),
        (3, "z", "en", None),
        (4, None, "en", "no words"),
        (5, "left out", "en", "unnamed"),
    ]
    docs_df = documents(rows)
    mixed_df = mix_sources(
        docs_df, {"a": 1, None: 1, "no words": 1}, share=5, max_epochs=2
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:4] for row in mixed_df.collect()) == Counter(2 * rows[:6])


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents([]), (1, 2, 3)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents([]), {"a": -1})
