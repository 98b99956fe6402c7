"""Quality filtering that compares a document's character and common-word distributions with its language's.

Reference distributions are learned from the whole corpus. Distances are base-2 Jensen-Shannon distances, from 0 to 1.
Only built-in Spark functions are used. Documents are profiled row by row, so text is never shuffled.
The reference table has one row per language and is broadcast only if its measured size is small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from spokelake.llm.corpus import WORD, as_decision_lookup, select_id_and_text
from spokelake.operators.frames import (
    with_join_hint,
    create_local_df,
    with_pushdown_barrier,
)
from spokelake.session import materialize, materialize_with_metrics

SYMBOLS = "#*$%&|<>"
# Character classes in addition to lowercase letters and "other": uppercase letters, letters of caseless scripts,
# digits, and sentence punctuation.
_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{N}",
    r".,;:!?'\"()\p{Pd}\p{Pi}\p{Pf}",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_REFERENCE_SCHEMA = "lang string, class_shares array<double>, words array<string>, word_shares array<double>"
# Memory overhead of a reference, excluding string contents: per language and per word.
_LANGUAGE_BYTES, _WORD_BYTES = 192, 24
_BLOCK_BYTES = 256 << 10
_LISTED_WORDS = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and limits for learning language references.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated trigrams. Distance checks are skipped for histograms with fewer than ``min_chars`` characters
    or ``min_terms`` terms (runs of letters). Each language with at least ``min_language_docs`` documents gets a
    reference built from its top ``common_words`` words by document frequency.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    min_chars: int = 100
    min_terms: int = 40
    common_words: int = 24
    min_language_docs: int = 10


@dataclass(frozen=True)
class LanguageReference:
    """A language's mean histograms. The last entry of ``word_shares`` covers all words not in ``words``."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


def _extract_terms() -> Column:
    return array_remove(split(lower("text"), r"[^\p{L}\p{M}]+"), "")


def _words() -> Column:
    """Extract the matches of ``WORD``. Splitting on a single literal character avoids a regex and is much faster."""
    normalized = reduce(
        lambda text, space: replace(text, lit(space), lit(" ")),
        "\t\n\v\f\r",
        col("text"),
    )
    return array_remove(split(normalized, " "), "")


def _collect_ordered(value_col: str, order_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def _common_words(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the top ``words`` by document frequency for each ``lang`` with enough documents."""
    docs_with_lang = docs.dropna(subset=["lang"])
    languages = (
        docs_with_lang.groupBy("lang")
        .count()
        .filter(col("count") >= rules.min_language_docs)
    )
    doc_terms = docs_with_lang.select(
        "lang", explode_outer(array_distinct(_extract_terms())).alias("word")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "word"))
    ranked = (
        doc_terms.groupBy("lang", "word")
        .agg(F.count("word").alias("uses"))
        .withColumn("rank", rank)
    )
    top_words = ranked.filter(f"rank <= {rules.common_words} AND uses > 0")
    return (
        top_words.groupBy("lang")
        .agg(_collect_ordered("word", "rank").alias("words"))
        .join(languages, "lang", "semi")
    )


def _materialize_with_size(languages: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the ``lang`` and ``words`` rows, and estimate the total size of their references in bytes."""
    row_bytes = (
        octet_length(concat_ws("", "lang", "words"))
        + _LANGUAGE_BYTES
        + _WORD_BYTES * size("words")
    )
    materialized, metrics = materialize_with_metrics(
        languages, "languages", size=F.sum(row_bytes)
    )
    return materialized, metrics["size"] or 0


def _counted_terms(languages: DataFrame) -> Column:
    """Filter ``terms`` to the ``words`` of any language, or keep all terms if that list is too large to inline."""
    vocabulary = [
        word
        for (word,) in languages.select(explode("words"))
        .distinct()
        .take(_LISTED_WORDS + 1)
    ]
    return (
        col("terms")
        if len(vocabulary) > _LISTED_WORDS
        else F.filter("terms", lambda term: term.isin(*vocabulary))
    )


def _with_repeat_words(docs: DataFrame) -> DataFrame:
    """Add the number of ``words`` covered by repeated trigrams.

    Each trigram is encoded as its hash, with the low bits replaced by its position. Sorting these keys makes equal
    trigrams adjacent, and their words are then compared to rule out hash collisions.
    """
    trigram_keys = """if(size(words) < 4, array(0L), sort_array(transform(sequence(0, size(words) - 3),
        i -> xxhash64(words[i], words[i + 1], words[i + 2]) & ~low_bits | i)))"""
    candidate_pairs = """if(size(windows) < 2, array(), transform(
        filter(sequence(1, size(windows) - 1), i -> (windows[i] ^ windows[i - 1]) & ~low_bits = 0),
        i -> struct(int(windows[i - 1] & low_bits) AS p, int(windows[i] & low_bits) AS q)))"""
    repeat_positions = f"""flatten(transform(filter({candidate_pairs}, t -> slice(words, t.p + 1, 3) = slice(words, t.q + 1, 3)),
        t -> array(t.p, t.p + 1, t.p + 2, t.q, t.q + 1, t.q + 2)))"""
    return (
        docs.withColumn("low_bits", expr("shiftleft(1L, length(bin(size(words)))) - 1"))
        .withColumn("windows", expr(trigram_keys))
        .withColumn("n_repeat_words", size(array_distinct(expr(repeat_positions))))
    )


def _build_profiles(
    docs: DataFrame, counted_terms: Column, rules: QualityRules
) -> DataFrame:
    """Compute each document's base counts, ``class_counts``, and the ``word_counts`` of its ``counted_terms``."""
    tokenized = docs.withColumns(
        {
            "words": _words(),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
            "terms": _extract_terms(),
            "marks": regexp_replace("text", r"[\p{Ll}\x20\x09-\x0D]+", ""),
        }
    )
    with_counts = _with_repeat_words(tokenized).withColumns(
        {
            "word_chars": length(concat_ws("", "words")),
            "classes": array(
                *(
                    length(regexp_replace("marks", f"[^{char_class}]+", ""))
                    for char_class in _CHAR_CLASSES
                )
            ),
            "hits": sort_array(counted_terms),
        }
    )
    run_bounds = "filter(sequence(0, size(hits)), i -> i IN (0, size(hits)) OR get(hits, i) != get(hits, i - 1))"
    run_lengths = "transform(slice(runs, 2, size(runs)), (stop, i) -> struct(hits[runs[i]], stop - runs[i]))"
    n_other_chars = "length(marks) - aggregate(classes, 0, (total, n) -> total + n)"
    counts = {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": length(regexp_replace("marks", f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_terms": size("terms"),
    }
    profiles = with_counts.withColumn("runs", expr(run_bounds)).select(
        "doc_id",
        "lang",
        xxhash64("text").alias("text_key"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        expr(
            f"concat(classes, array(word_chars - length(marks), {n_other_chars}))"
        ).alias("class_counts"),
        map_from_entries(expr(run_lengths)).alias("word_counts"),
    )
    fails_base_rules = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return profiles.withColumn("base_failed", expr(fails_base_rules))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _js_divergence_term(p: Column, q: Column) -> Column:
    """Compute one bin's contribution to the Jensen-Shannon divergence."""
    return sum(
        when(prob > 0, prob / 2 * log2(2 * prob / (p + q))).otherwise(0.0)
        for prob in (p, q)
    )


def jensen_shannon(counts: Column, total: Column, reference_probs: Column) -> Column:
    """Return the Jensen-Shannon distance of a histogram of ``total`` items from ``reference_probs``; null if empty."""
    contributions = zip_with(
        transform(counts, lambda count: count / total),
        reference_probs,
        _js_divergence_term,
    )
    return when(total > 0, sqrt(greatest(_array_sum(contributions), lit(0.0))))


def _exceeds_distance_limit(
    distance_col: str, limit: float, size_col: str, min_size: int, n_bins: int
) -> Column:
    """Check whether a distance exceeds ``limit`` after allowing for sampling noise.

    A sample of n items diverges from its source distribution by about (n_bins - 1) / (8 n ln 2), following a scaled
    chi-squared distribution. That mean plus three standard deviations is added to the squared limit.
    """
    noise_margin = (n_bins - 1 + 3 * math.sqrt(2 * (n_bins - 1))) / (8 * math.log(2))
    exceeds_limit = F.pow(distance_col, 2) > limit**2 + try_divide(
        lit(noise_margin), size_col
    )
    return coalesce((col(size_col) >= min_size) & exceeds_limit, lit(False))


def _word_match(reference: Column) -> Column:
    """Return a profile's ``word_distance`` from a reference, with the reference's ``lang`` and ``class_shares``."""
    n_terms = col("n_terms")

    def compute_distance(counts: Column) -> Column:
        return jensen_shannon(
            array_append(counts, n_terms - _array_sum(counts)),
            n_terms,
            reference["word_shares"],
        )

    counts = transform(
        reference["words"], lambda word: coalesce(col("word_counts")[word], lit(0.0))
    )
    # Wrap the counts in a single-element array so the lookups are evaluated only once.
    word_distance = transform(array(counts), compute_distance)[0].alias("word_distance")
    return struct(
        word_distance,
        *(reference[name].alias(name) for name in ("lang", "class_shares")),
    )


def _with_closest_match(
    profiles: DataFrame, references: DataFrame, size_bytes: int
) -> DataFrame:
    """Add each profile's ``match`` with the closest ``reference`` in ``references``, which must not be empty.

    References are grouped into blocks, so the cross join replicates a profile per block instead of per language.
    """
    block_id = pmod(xxhash64("lang"), lit(size_bytes // _BLOCK_BYTES + 1))
    blocks = (
        references.groupBy(block_id)
        .agg(collect_list("reference").alias("block"))
        .select("block")
    )
    joined = profiles.crossJoin(with_join_hint(blocks, size_bytes))
    matches = joined.withColumn("match", array_min(transform("block", _word_match)))
    passthrough_cols = (
        first(name).alias(name) for name in profiles.columns if name != "row"
    )
    return matches.groupBy("row").agg(*passthrough_cols, F.min("match").alias("match"))


def _evaluate_profiles(
    profiles: DataFrame, references: DataFrame, size_bytes: int, rules: QualityRules
) -> DataFrame:
    """Add each profile's ``reference_lang``, its word and character distances from that reference, and ``kept``."""

    def is_word_outlier(distance_col: str) -> Column:
        return _exceeds_distance_limit(
            distance_col,
            rules.max_word_distance,
            "n_terms",
            rules.min_terms,
            rules.common_words + 1,
        )

    reference_lookup = references.select("lang", struct("*").alias("reference"))
    declared_match = when(col("reference").isNotNull(), _word_match(col("reference")))
    matched = with_pushdown_barrier(
        profiles.join(with_join_hint(reference_lookup, size_bytes), "lang", "left"),
        match=declared_match,
    ).drop("reference")
    if not references.isEmpty():
        needs_fallback = col("lang").isNull() | is_word_outlier("match.word_distance")
        closest = _with_closest_match(
            matched.filter(needs_fallback).drop("match"), reference_lookup, size_bytes
        )
        matched = matched.filter(~needs_fallback).unionByName(closest)
    char_distance = jensen_shannon(
        col("class_counts"), col("word_chars"), col("match.class_shares")
    )
    scored = with_pushdown_barrier(
        matched,
        reference_lang=col("match.lang"),
        word_distance=col("match.word_distance"),
        char_distance=when(col("match").isNotNull(), char_distance),
    )
    is_char_outlier = _exceeds_distance_limit(
        "char_distance",
        rules.max_char_distance,
        "word_chars",
        rules.min_chars,
        _N_CHAR_CLASSES,
    )
    return scored.withColumn(
        "kept",
        ~(col("base_failed") | is_char_outlier | is_word_outlier("word_distance")),
    )


def _compute_references(profiles: DataFrame, languages: DataFrame) -> DataFrame:
    """Compute the mean histograms for each of ``languages``, weighting documents equally regardless of length."""
    shares = concat(
        transform("class_counts", lambda count: count / col("word_chars")),
        transform(
            "words",
            lambda word: coalesce(col("word_counts")[word], lit(0)) / col("n_terms"),
        ),
    )
    valid_profiles = profiles.filter(col("n_terms") > 0).join(languages, "lang")
    bins = valid_profiles.select("lang", posexplode_outer(shares).alias("bin", "share"))
    # Round to remove floating-point differences caused by the order in which partial sums are merged.
    means = bins.groupBy("lang", "bin").agg(F.round(avg("share"), 7).alias("share"))
    histograms = (
        means.groupBy("lang")
        .agg(_collect_ordered("share", "bin").alias("mean"))
        .join(languages, "lang")
    )
    common_shares = F.slice("mean", _N_CHAR_CLASSES + 1, size("words"))
    word_shares = array_append(
        common_shares, greatest(1 - _array_sum(common_shares), lit(0.0))
    ).alias("word_shares")
    return histograms.select(
        "lang",
        F.slice("mean", 1, _N_CHAR_CLASSES).alias("class_shares"),
        "words",
        word_shares,
    )


def _learn_references(
    profiles: DataFrame, languages: DataFrame, size_bytes: int, rules: QualityRules
) -> DataFrame:
    """Fit initial references and refit on the profiles they accept. Languages with none keep the initial reference."""
    valid_profiles = profiles.filter(~col("base_failed"))
    languages = with_join_hint(languages, size_bytes)
    initial = materialize(
        _compute_references(valid_profiles, languages), "rough-references"
    )
    refined = _compute_references(
        _evaluate_profiles(valid_profiles, initial, size_bytes, rules).filter("kept"),
        languages,
    )
    refined = materialize(refined, "references")
    return refined.unionByName(initial.join(refined, "lang", "anti"))


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Return counts, distances and ``kept`` for each row of ``docs``, which needs ``doc_id``, ``text`` and ``lang``.

    Unless provided, ``references`` are learned in two passes: from all documents that pass the base rules, then from
    those the initial estimate accepts, so that low-quality text does not bias them. A document whose words do not fit
    its declared language is compared with the closest one instead, so a null or wrong ``lang`` is not penalized. If
    the declared language has no reference (e.g. too few documents), distances are null and only the base rules apply.

    Null or empty texts have no words and fail the base rules. Long texts are not truncated. Duplicate rows and null
    ids get no special treatment, and ties between languages are broken alphabetically. If there are no references,
    as with a very small table, distances are null and only the base rules apply. Empty input returns no rows.
    """
    if references and len({reference.lang for reference in references}) < len(
        references
    ):
        raise ValueError("A language can have only one reference.")
    texts = select_id_and_text(docs, col("lang").cast("string"))
    provided_df = (
        None
        if references is None
        else create_local_df(
            docs.sparkSession, _REFERENCE_SCHEMA, map(astuple, references)
        )
    )
    languages, size_bytes = _materialize_with_size(
        _common_words(texts, rules) if provided_df is None else provided_df
    )
    profiles = _build_profiles(texts, _counted_terms(languages), rules)
    profiles = materialize(
        profiles.withColumn("row", monotonically_increasing_id()), "profiles"
    )
    references_df = (
        _learn_references(profiles, languages, size_bytes, rules)
        if provided_df is None
        else languages
    )
    return _evaluate_profiles(profiles, references_df, size_bytes, rules).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("reference_lang", "char_distance", "word_distance", "text_key"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, preserving all columns."""
    rejected = (
        assess_quality(docs, rules, references)
        .filter(~col("kept"))
        .select("doc_id", "text_key")
    )
    rejected = as_decision_lookup(rejected.distinct(), "rejected")
    same_text = xxhash64(coalesce(docs["text"], lit(""))) == rejected["text_key"]
    return docs.join(
        rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]) & same_text, "left_anti"
    )
