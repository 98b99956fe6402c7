"""Classify paragraphs by licence family: logistic regression on word n-grams, confirmed against standard notices.

A paragraph's features are its unigrams and bigrams that appear in the model's vocabulary. The model has a class for
"no known licence", and its probabilities are calibrated on held-out examples. Scanning uses only built-in Spark
functions: words are broadcast-joined to the vocabulary, and only the matched feature indices are shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    exp,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from spokelake.llm import license_notices
from spokelake.llm.corpus import select_id_and_text
from spokelake.llm.license_notices import PROPRIETARY, UNKNOWN
from spokelake.operators.frames import with_pushdown_barrier
from spokelake.session import materialize

# A blank line, or a line break after the end of a sentence. Line wrapping alone does not split a notice.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
# N-grams made up entirely of these words are too common to use as features.
_STOP_WORDS = "a all an and any are as at be by can for in is it not of on or that the this to was with you".split()
_HOLDOUT_MODULUS = 5
_TEMPERATURES = np.geomspace(0.25, 4, 41)


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier.

    ``weights`` has a row per feature in ``grams`` and a column per family; the first family is ``UNKNOWN``.
    ``templates`` lists the feature indices of each notice, grouped by family. Logits are divided by
    ``temperature``, and a family is predicted only if its probability is at least ``threshold``.
    """

    families: list[str]
    grams: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]
    temperature: float = 1.0
    threshold: float = 0.5


def _nested_lit(value: object, data_type: str) -> Column:
    """Encode nested data as a single literal, which is far cheaper to plan than one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def labelled_rows(
    spark: SparkSession, examples: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from ``(text, family)`` pairs."""
    rows = [{"text": text, "family": family} for text, family in examples]
    return spark.range(1, numPartitions=1).select(
        inline(_nested_lit(rows, "array<struct<text:string,family:string>>"))
    )


def _words(text_col: str) -> Column:
    return regexp_extract_all(
        F.replace(lower(text_col), lit("licenc"), lit("licens")),
        lit(r"[\p{L}\p{N}]+"),
        0,
    )


def _ngrams_at(word: Column, next_word: Column) -> Column:
    """Return the unigram and bigram starting at ``word``. The bigram is null for the last word."""
    return array(word, concat(word, lit(" "), next_word))


def _with_ngrams(examples: DataFrame) -> DataFrame:
    grams = flatten(
        transform("words", lambda word, pos: _ngrams_at(word, get("words", pos + 1)))
    )
    informative = F.filter(
        grams,
        lambda gram: exists(split(gram, " "), lambda word: ~word.isin(_STOP_WORDS)),
    )
    return (
        examples.withColumn("words", _words("text"))
        .withColumn("grams", array_distinct(informative))
        .drop("words")
    )


def train_license_model(
    spark: SparkSession,
    examples: DataFrame | None = None,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_examples: int = 50_000,
    max_features: int = 10_000,
    false_positive_rate: float = 0.01,
) -> LicenseModel:
    """Fit the model on paragraphs with ``text`` and ``family`` columns, taken from ``license_notices`` by default.

    Uses the ``templates`` plus up to ``max_examples`` examples, sampled by hash. The ``max_features`` most frequent
    n-grams form the vocabulary, and regularization sets most weights to zero. A fifth of the examples is held out to
    choose the temperature by maximum likelihood and a threshold that limits accepted ``UNKNOWN`` examples to
    ``false_positive_rate``.
    """
    templates = license_notices.templates() if templates is None else templates
    examples = (
        labelled_rows(spark, license_notices.labelled_examples())
        if examples is None
        else examples
    )
    families = [UNKNOWN, *templates]
    sample = (
        examples.filter(col("family").isin(families)).select("text", "family").dropna()
    )
    sample = (
        sample.orderBy(xxhash64("text", "family"))
        .limit(max_examples)
        .withColumn("is_template", lit(False))
    )
    notices = labelled_rows(
        spark, ((text, family) for family, texts in templates.items() for text in texts)
    )
    dataset = _with_ngrams(
        sample.union(notices.withColumn("is_template", lit(True)))
    ).withColumns(
        {
            "label": array_position(lit(families), col("family")) - 1,
            "held_out": ~col("is_template")
            & (pmod(xxhash64("text"), lit(_HOLDOUT_MODULUS)) == 0),
        }
    )
    dataset = materialize(dataset.coalesce(1), "license-examples")

    training = dataset.filter("NOT held_out")
    by_gram = training.select("is_template", explode("grams").alias("gram")).groupBy(
        "gram"
    )
    gram_counts = by_gram.agg(
        F.max("is_template").alias("needed"), count("*").alias("n")
    )
    vocabulary = [
        row.gram
        for row in gram_counts.orderBy(desc("needed"), desc("n"), "gram").take(
            max_features
        )
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=30
    )
    lr_model = regression.fit(vectorizer.transform(training))

    gram_to_index = {gram: index for index, gram in enumerate(vocabulary)}
    template_features = [[] for _ in families]
    for notice in dataset.filter("is_template").collect():
        template_features[notice.label].append(
            [gram_to_index[gram] for gram in notice.grams if gram in gram_to_index]
        )
    weights = lr_model.coefficientMatrix.toArray().T.tolist()
    intercepts = lr_model.interceptVector.toArray().tolist()
    model = LicenseModel(families, vocabulary, weights, intercepts, template_features)
    return _calibrate(
        model,
        lr_model.transform(vectorizer.transform(dataset.filter("held_out"))),
        false_positive_rate,
    )


def _calibrate(
    model: LicenseModel, held_out: DataFrame, false_positive_rate: float
) -> LicenseModel:
    rows = held_out.select("rawPrediction", "label").collect()
    if not rows:
        return model
    logits = np.array([row.rawPrediction.toArray() for row in rows])
    labels = np.array([row.label for row in rows])

    def log_softmax(temperature: float) -> np.ndarray:
        return logits / temperature - np.logaddexp.reduce(
            logits / temperature, axis=1, keepdims=True
        )

    temperature = max(
        _TEMPERATURES,
        key=lambda candidate: log_softmax(candidate)[
            np.arange(len(rows)), labels
        ].sum(),
    )
    false_positive_probs = np.exp(log_softmax(temperature)[labels == 0, 1:]).max(axis=1)
    threshold = np.quantile(
        np.append(false_positive_probs, 0.0), 1 - false_positive_rate
    )
    return replace(
        model,
        temperature=float(temperature),
        threshold=max(model.threshold, float(threshold)),
    )


def _paragraph_features(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the sorted ``features`` of each paragraph, omitting paragraphs that have none."""
    spark = docs.sparkSession
    vocabulary = spark.range(1, numPartitions=1).select(
        posexplode(_nested_lit(model.grams, "array<string>")).alias("feature", "gram")
    )
    first_words = sorted({gram.partition(" ")[0] for gram in model.grams})
    prefixes = spark.range(1, numPartitions=1).select(
        explode(_nested_lit(first_words, "array<string>")).alias("word")
    )
    paragraphs = (
        select_id_and_text(docs)
        .select(
            "doc_id",
            posexplode_outer(split("text", _PARAGRAPH_BREAK)).alias(
                "paragraph", "text"
            ),
        )
        .select(
            "doc_id",
            "paragraph",
            xxhash64("text").alias("text_key"),
            _words("text").alias("words"),
        )
    )
    return (
        paragraphs.select("*", posexplode_outer("words").alias("place", "word"))
        .join(broadcast(prefixes), "word", "left_semi")
        .withColumn(
            "gram", explode(_ngrams_at(col("word"), get("words", col("place") + 1)))
        )
        .join(broadcast(vocabulary), "gram")
        .groupBy("doc_id", "paragraph", "text_key")
        .agg(sort_array(collect_set("feature")).alias("features"))
    )


def _distinctive_features(templates: list[list[list[int]]]) -> list[list[list[int]]]:
    """Return each notice's features that are unique to its family (e.g. the licence name), or all if none are."""
    family_counts = Counter(
        feature for notices in templates for feature in set().union(*notices)
    )
    return [
        [
            [feature for feature in notice if family_counts[feature] == 1] or notice
            for notice in notices
        ]
        for notices in templates
    ]


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel, min_template_match: float = 0.6
) -> DataFrame:
    """Predict the licence family of each paragraph.

    Returns one row per ``doc_id`` and zero-based ``paragraph`` with at least one feature; all others are unknown.

    ``family`` is the most likely family if its ``probability`` meets the model's threshold, otherwise ``UNKNOWN``.
    ``template_match`` is the highest fraction of a notice's features found in the paragraph, over that family's
    notices. A notice scores 0 if the paragraph matches only wording shared with other families. The prediction is
    ``confirmed`` if the match is at least ``min_template_match``.
    """
    weights = _nested_lit(model.weights, "array<array<double>>")

    def add_feature_weights(acc: Column, feature: Column) -> Column:
        return zip_with(acc, weights[feature], lambda score, weight: score + weight)

    scores = aggregate(
        "features", _nested_lit(model.intercepts, "array<double>"), add_feature_weights
    )
    scored = with_pushdown_barrier(_paragraph_features(docs, model), scores=scores)
    known_scores = F.slice("scores", 2, len(model.families))
    scored = with_pushdown_barrier(
        scored, best=array_position(known_scores, array_max(known_scores)).cast("int")
    )

    def add_softmax_term(acc: Column, score: Column) -> Column:
        return acc + exp((score - col("scores")[col("best")]) / model.temperature)

    def score_template_match(notice: Column, distinctive_features: Column) -> Column:
        match_ratio = try_divide(
            size(array_intersect(notice, "features")), size(notice)
        )
        return when(
            arrays_overlap(distinctive_features, "features"), match_ratio
        ).otherwise(0.0)

    def get_best_family(notices: list[list[list[int]]]) -> Column:
        return _nested_lit(notices, "array<array<array<int>>>")[col("best")]

    match_ratios = zip_with(
        get_best_family(model.templates),
        get_best_family(_distinctive_features(model.templates)),
        score_template_match,
    )
    scored = with_pushdown_barrier(
        scored, probability=1 / aggregate("scores", lit(0.0), add_softmax_term)
    )
    is_known = col("probability") >= model.threshold
    matched = with_pushdown_barrier(
        scored, template_match=when(is_known, array_max(match_ratios))
    )
    return matched.select(
        "doc_id",
        "paragraph",
        when(is_known, lit(model.families)[col("best")])
        .otherwise(UNKNOWN)
        .alias("family"),
        "probability",
        "template_match",
        coalesce(col("template_match") >= min_template_match, lit(False)).alias(
            "confirmed"
        ),
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_template_match: float = 0.6
) -> DataFrame:
    """Return one row per ``doc_id`` with the ``license`` of its first confirmed paragraph, or ``UNKNOWN`` if none.

    A document states its own licence before any it mentions or bundles. "All rights reserved" often precedes an open
    licence, so ``PROPRIETARY`` is chosen only if no other family is confirmed. The output includes the selected
    ``paragraph`` with its ``probability`` and ``template_match``. ``licenses`` is a comma-separated list of all
    confirmed families; filter on it when any restriction matters. ``n_unconfirmed`` counts the predictions that no
    notice confirms, for review.

    Every paragraph is classified regardless of document length; null or empty text has no paragraphs. Rows with the
    same id, including null, are aggregated together: ties go to the highest-probability paragraph and duplicates
    count once. Empty input returns no rows.
    """
    predictions = classify_paragraphs(docs, model, min_template_match).filter(
        col("family") != UNKNOWN
    )
    is_confirmed = col("confirmed")
    is_open = (col("family") != PROPRIETARY).alias("is_open")
    neg_position = (-col("paragraph")).alias("earliness")
    ranking_key = struct(
        is_open, neg_position, "probability", "template_match", "family"
    )
    doc_licenses = predictions.groupBy("doc_id").agg(
        F.max(when(is_confirmed, ranking_key)).alias("declared"),
        sort_array(collect_set(when(is_confirmed, col("family")))).alias("licenses"),
        count_if(~is_confirmed).alias("n_unconfirmed"),
    )
    doc_ids = select_id_and_text(docs).select(col("doc_id").alias("any_id")).distinct()
    return doc_ids.join(
        doc_licenses, col("any_id").eqNullSafe(col("doc_id")), "left"
    ).select(
        col("any_id").alias("doc_id"),
        coalesce("declared.family", lit(UNKNOWN)).alias("license"),
        (-col("declared.earliness")).alias("paragraph"),
        F.round("declared.probability", 6).alias("probability"),
        "declared.template_match",
        concat_ws(",", "licenses").alias("licenses"),
        zeroifnull("n_unconfirmed").alias("n_unconfirmed"),
    )
