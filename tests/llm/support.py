"""Helpers for testing with small corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from spokelake.llm.queries import tokenizer_path
from spokelake.operators.frames import create_local_df
from spokelake.specification import get_job_sql
from tests.support.compare import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "node",
        "root",
        "size",
        "kept",
        "row",
        "words",
        "start",
        "ids",
        "count",
        "copies",
        "text_key",
        "row_key",
    ),
    *("payload", "digest", "paragraph", "spans", "chosen_id", "a.b"),
)
_FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on with as by be this are at from or an not but".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es aus er".split(),
}
_SYLLABLES = "ka lo mi ren tus bel ora vin dal pe".split()


def generate_prose(seed: Hashable, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of synthetic words mixed with the language's function words at Zipfian frequencies."""
    rng = Random(str(seed))
    function_words = _FUNCTION_WORDS[lang]
    weights = [1 / rank for rank in range(1, len(function_words) + 1)]

    def generate_word(position: int) -> str:
        word = "".join(
            rng.choices(function_words, weights)
            if rng.random() < 0.4
            else rng.choices(_SYLLABLES, k=3)
        )
        return (
            word.capitalize()
            if position % 12 == 0
            else f"{word}." if position % 12 == 11 else word
        )

    return " ".join(map(generate_word, range(n_words)))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Return the text with the words at ``positions`` replaced by new ones."""
    return " ".join(
        f"edit{mark}x{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples and add the ``CONFLICTING_COLUMNS``."""
    rows_with_defaults = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    return with_conflicting_columns(
        create_local_df(
            SparkSession.active(), DOCUMENTS_SCHEMA, rows_with_defaults
        ).coalesce(3)
    )


@contextmanager
def settings(spark: SparkSession, **changes: object) -> Iterator[None]:
    """Temporarily override SQL configs. Keys omit the ``spark.sql.`` prefix and use underscores for dots."""
    overrides = {
        f"spark.sql.{key.replace('_', '.')}": str(value)
        for key, value in changes.items()
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def force_partitions(spark: SparkSession, n_partitions: int = 5):
    """Fix the shuffle partition count and disable AQE coalescing so small data spans several tasks, as large data would."""
    return settings(
        spark,
        adaptive_coalescePartitions_enabled=False,
        shuffle_partitions=n_partitions,
    )


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(
    text: str | None, eos_id: int, path: str | None = None
) -> list[int]:
    return [
        *_tokenizer(path or tokenizer_path())
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_id,
    ]


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def reference_connected_components(
    nodes: Iterable, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each node to the smallest node in its connected component, using brute-force pairwise comparison."""
    components: list[list] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [sum(adjacent, [node])]
    return {node: min(component) for component in components for node in component}


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        expected = connection.sql(get_job_sql(query))
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def assert_no_python_in_plan(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert not [name for name in ("Python", "Arrow", "Pandas", "RDD") if name in plan]
