"""Mix sources to target weights: full epochs first, then a weighted sample for each source's remaining budget.

Sampling follows Efraimidis and Spirakis (2006): each document gets an exponential random key divided by its quality
weight, and each source's documents are selected in key order. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    regexp_replace,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spokelake.llm.corpus import WORD, as_decision_lookup, uniform
from spokelake.operators.prefix_sums import with_prefix_sum
from spokelake.operators.skew import salted_join
from spokelake.session import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-6


def prose_score(text: Column) -> Column:
    """Return a simple quality weight: the fraction of letter or whitespace characters, raised to the fourth power."""
    return F.pow(
        1
        - try_divide(
            length(regexp_replace(text, r"[\p{L}\p{M}\s]+", "")), length(text)
        ),
        4,
    )


def _row_key(quality: Column | None) -> Column:
    """Return a content hash that distinguishes rows with the same id."""
    return xxhash64(
        "text", isnull("source"), "source", *([] if quality is None else [quality])
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_prefix_sum(
        sources.withColumn("unnamed", isnull("source")),
        "rank",
        lit(1),
        ["unnamed", "source"],
    )
    cycle = lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", get(cycle, (col("rank") % len(weights)).cast("int"))
    ).drop("unnamed", "rank")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: targets are ``min(cap, level * weight)`` and sum to the budget.

    Sources saturate in order of ``cap / weight``. Assuming every source before a given one is saturated yields a
    lower bound on the level, which is exact for the first unsaturated source. The true level is therefore the
    maximum of these bounds.
    """
    weight = col("weight")
    cap = col("source_size") * max_epochs
    sources, metrics = materialize_with_metrics(
        sources, "source-weights", size=F.sum("source_size")
    )
    active = sources.filter(weight > 0).withColumn("full_at", cap / weight)
    active = with_prefix_sum(active, "cap_before", cap, ["full_at", "source"])
    active = with_prefix_sum(active, "weight_before", weight, ["full_at", "source"])
    (total_weight,) = active.agg(F.max(col("weight_before") + weight)).first()
    remaining_weight = greatest(lit(total_weight) - col("weight_before"), weight)
    (level,) = active.agg(
        F.max((share * (metrics["size"] or 0) - col("cap_before")) / remaining_weight)
    ).first()
    return sources.withColumn(
        "target", least(cap.cast("double"), weight * (level or 0.0))
    )


def _compute_cutoffs(ranked: DataFrame) -> DataFrame:
    """Compute the sampling cutoff for each source whose remaining word budget (``rest``) ends mid-document.

    The boundary document, which starts at ``split_at``, is included or excluded whole, and the ``cut`` for the other
    documents shifts by its size to compensate. It is included if more than half of it fits, unless the other
    documents can only compensate for the opposite choice.
    """
    offset = col("before")
    size = col("size")
    remainder = col("rest")
    overshoot = greatest(size - remainder, lit(0))
    shortfall = greatest(remainder - (col("source_size") - size), lit(0))
    mostly_fits = offset + size / 2 < remainder
    is_selected = when(overshoot == shortfall, mostly_fits).otherwise(
        overshoot < shortfall
    )
    return ranked.filter((offset < remainder) & (remainder < offset + size)).select(
        "source_key",
        "n_docs",
        offset.alias("split_at"),
        is_selected.alias("split_is_taken"),
        (remainder + when(is_selected, -size).otherwise(size)).alias("cut"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include. ``docs`` must have ``doc_id``, ``text`` and ``source``.

    ``weights`` either maps sources to weights (0 if missing) or is a sequence assigned round-robin to the sources in
    name order, nulls last. The budget, ``share`` times the total word count, is split across sources by weight. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others. ``quality``
    (default ``prose_score``) weights a document's chance of selection in the final, partial epoch. Documents are never
    split, so a source misses its target by at most half a document; if the budget ends inside a long one, adjacent
    documents in the sampling order compensate. Selection is deterministic given the rows and ``seed``.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies``,
    ``taken`` in words and ``row_key``. Null is treated as a regular source. Null or empty text has size 0 and is
    sampled normally, and a null, NaN or non-positive quality is clamped to the minimum. Rows with null or duplicate
    ids are all planned; order is unspecified only among exact duplicates. Empty input returns no rows.
    """
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("There must be weights, and none may be negative.")
    quality_weight = (prose_score(col("text")) if quality is None else quality).cast(
        "double"
    )
    doc_stats = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        zeroifnull(regexp_count("text", lit(WORD))).cast("bigint").alias("size"),
        _row_key(quality).alias("row_key"),
        greatest(nanvl(quality_weight, lit(0.0)), lit(_MIN_QUALITY)).alias("quality"),
    )
    sampling_key = -log(uniform(lit(seed), "doc_id", "row_key")) / col("quality")
    doc_stats = materialize(
        doc_stats.withColumn("lot", sampling_key).drop("quality"), "sizes"
    )

    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    targets = _with_targets(
        _with_weights(materialize(sources, "sources"), weights), share, max_epochs
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("source_key")
    targets = materialize(
        targets.select(source_key, "source_size", "target", "n_docs"), "targets"
    )
    ranked = with_prefix_sum(
        doc_stats,
        "before",
        col("size"),
        order=["lot", "doc_id", "row_key"],
        by=["source"],
    )
    ranked = salted_join(
        ranked.select("*", source_key),
        targets,
        "source_key",
        "n_docs",
        spread_by="before",
    )
    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - full_epochs * col("source_size")
    ranked = materialize(ranked.drop("lot").withColumn("rest", remainder), "queue")
    cutoffs = materialize(_compute_cutoffs(ranked), "cuts")
    ranked = salted_join(
        ranked.drop("n_docs"),
        cutoffs,
        "source_key",
        "n_docs",
        spread_by="before",
        how="left",
    )

    is_boundary_doc = (col("before") == col("split_at")) & (col("size") > 0)
    in_budget = col("before") + col("size") / 2 < coalesce("cut", "rest")
    copies = (
        full_epochs
        + when(is_boundary_doc, col("split_is_taken")).otherwise(in_budget).cast("int")
    ).cast("int")
    n_words = (copies * col("size")).alias("taken")
    return ranked.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        n_words,
        "row_key",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` the number of times given by ``plan_mix``, preserving all columns.

    Exact duplicates are indistinguishable, so each gets the rounded mean of their planned copy counts.
    """
    plan = plan_mix(docs, weights, share, max_epochs, quality, seed)
    copy_counts = plan.groupBy("doc_id", "row_key").agg(
        F.round(avg("copies")).cast("int").alias("copies")
    )
    copy_counts = as_decision_lookup(
        copy_counts.filter("copies > 0").toDF("chosen_id", "chosen_key", "copies"),
        "mix",
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), "doc_id", _row_key(quality).alias("row_key")
    )
    mixed = keyed_docs.join(
        copy_counts, expr("doc_id <=> chosen_id AND row_key = chosen_key")
    )
    return mixed.select(inline(array_repeat("row", "copies")))
