"""Graph algorithms implemented as iterative joins. Links are rows from node ``a`` to node ``b``, most with a ``weight``.

The state is checkpointed to scratch storage every few iterations to truncate the query plan and survive executor
loss. The previous checkpoint is then released. Messages to a node are partially aggregated before the shuffle, so
the cost of a high-degree node is bounded by its number of links.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    octet_length,
    posexplode,
    when,
    zeroifnull,
)

from spokelake.functions.aggregates import most_frequent
from spokelake.operators.components import connected_components
from spokelake.operators.frames import with_join_hint
from spokelake.operators.skew import join_totals
from spokelake.session import materialize, materialize_with_metrics, release

_RANK_STEPS = 7
_PATH_STEPS = 4
_LABEL_STEPS = 5
# Size allowance for numeric fields. A node's state holds its id, at most one other id, and a few numbers.
_NUMBER_BYTES = 128


class Graph:
    """A weighted directed graph whose links and nodes are materialized to scratch storage.

    ``nodes`` has one row per ``node`` with its out-degree (``out_links``), in-degree (``in_links``) and ``out_weight``.
    """

    def __init__(self, links: DataFrame) -> None:
        self.links = materialize(links, "links")
        is_outgoing = col("side") == 0
        nodes = (
            self.links.select(
                posexplode(array("a", "b")).alias("side", "node"), "weight"
            )
            .groupBy("node")
            .agg(
                count_if(is_outgoing).alias("out_links"),
                count_if(~is_outgoing).alias("in_links"),
                F.sum(when(is_outgoing, col("weight"))).alias("out_weight"),
            )
        )
        state_bytes = count("*") * (
            2 * zeroifnull(F.max(octet_length("node"))) + _NUMBER_BYTES
        )
        self.nodes, metrics = materialize_with_metrics(
            nodes, "nodes", state_bytes=state_bytes
        )
        self._state_bytes = metrics["state_bytes"]

    def send(self, state: DataFrame, to_self: bool = False) -> DataFrame:
        """Return one message per link: the destination ``node``, the ``weight`` and the source node's state.

        ``to_self`` adds self-loops with a null weight. The links are not shuffled if the state is known to be small
        enough to broadcast.
        """
        links = self.links.select("a", "b", "weight")
        if to_self:
            links = links.unionByName(
                self.nodes.select("node", "node").toDF("a", "b"),
                allowMissingColumns=True,
            )
        source_state = with_join_hint(
            state.withColumnRenamed("node", "a"), self._state_bytes
        )
        return links.join(source_state, "a").withColumnRenamed("b", "node")


class _Checkpoints:
    """Checkpoints an iterative computation, releasing each checkpoint once the next one is written."""

    def __init__(self, label: str) -> None:
        self._label, self._held = label, []

    def save(self, state: DataFrame, **metric_exprs: Column) -> tuple[DataFrame, dict]:
        state, metrics = materialize_with_metrics(
            state, self._label, nodes=count("*"), **metric_exprs
        )
        release(*self._held)
        self._held = [state]
        return state, metrics


def _self_message(column: str) -> Column:
    """Return an aggregate that selects ``column`` from a node's self-loop message."""
    return expr(f"max(if(weight IS NULL, {column}, NULL))")


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute a weighted PageRank ``score`` per ``node``. Scores sum to 1 and are each accurate to ``tolerance``.

    The scores are proportional to the solution of y = 1 + damping * inflow(y), even with dangling nodes, so an
    iteration needs no global sum. If every residual is at most e, the relative error of every y is at most e.
    Every few iterations, the iterates are linearly combined to minimize the residual (reduced rank
    extrapolation), which roughly halves the number of iterations.
    """
    y_cols = [f"y{step}" for step in range(_RANK_STEPS + 1)]
    residuals = [f"({curr} - {prev})" for prev, curr in zip(y_cols, y_cols[1:])]
    inner_products = array(
        *(
            expr(f"zeroifnull(sum({left} * {right}))")
            for left in residuals
            for right in residuals
        )
    )
    state = graph.nodes.select(
        "node", "out_weight", lit(1 / (1 - damping)).alias(y_cols[0])
    )
    total_error = math.inf
    extrapolate = True
    checkpoints = _Checkpoints("ranks")
    while True:
        for step in range(1, len(y_cols)):
            inflow = zeroifnull(
                F.sum(col(y_cols[step - 1]) * col("weight") / col("out_weight"))
            )
            prev_cols = (
                _self_message(name).alias(name)
                for name in ("out_weight", *y_cols[:step])
            )
            state = (
                graph.send(state, to_self=True)
                .groupBy("node")
                .agg(*prev_cols, (1 + damping * inflow).alias(y_cols[step]))
            )
        state, metrics = checkpoints.save(state, products=inner_products)
        coeffs = (
            _min_norm_coefficients(metrics["products"])
            if extrapolate
            else np.eye(_RANK_STEPS)[-1]
        )
        estimate = _linear_combination(y_cols[1:], coeffs)
        error = F.abs(_linear_combination(residuals, coeffs))
        # Plain iteration is guaranteed to reduce the total error to this bound; stop extrapolating if it is exceeded.
        error_bound = total_error * damping**_RANK_STEPS
        max_error, total_error, total_rank = state.agg(
            F.max(error), F.sum(error), F.sum(estimate)
        ).first()
        if (
            total_rank is None
            or max_error + total_error / (1 - damping) / abs(total_rank) <= tolerance
        ):
            return state.select("node", (estimate / lit(total_rank)).alias("score"))
        extrapolate = extrapolate and total_error <= error_bound
        state = state.select("node", "out_weight", estimate.alias(y_cols[0]))


def _min_norm_coefficients(inner_products: Sequence[float]) -> np.ndarray:
    """Return the coefficients, summing to 1, of the minimum-norm combination of vectors with these inner products."""
    gram_matrix = np.reshape(inner_products, (_RANK_STEPS, _RANK_STEPS))
    coeffs = np.linalg.solve(
        gram_matrix + np.diag(np.diag(gram_matrix) * 1e-10 + 1e-30),
        np.ones(_RANK_STEPS),
    )
    return coeffs / coeffs.sum()


def _linear_combination(expressions: Sequence[str], coeffs: np.ndarray) -> Column:
    return sum(
        expr(expression) * float(coeff)
        for expression, coeff in zip(expressions, coeffs)
    )


def shortest_paths(graph: Graph, source: str | None) -> DataFrame:
    """Return the minimum total ``weight`` from ``source`` to each ``node`` as ``distance``, or null if unreachable."""
    distance = col("distance")
    weight = col("weight")
    checkpoints = _Checkpoints("distances")
    is_improved = ~distance.eqNullSafe(col("before"))
    state = graph.nodes.filter(col("node") == lit(source)).select(
        "node", lit(0.0).alias("distance"), lit(None).cast("double").alias("before")
    )
    while True:
        for _ in range(_PATH_STEPS):
            state = (
                graph.send(state, to_self=True)
                .filter(is_improved | weight.isNull())
                .groupBy("node")
                .agg(
                    F.min(distance + zeroifnull(weight)).alias("distance"),
                    _self_message("distance").alias("before"),
                )
            )
        state, metrics = checkpoints.save(state, improved=count_if(is_improved))
        if not metrics["improved"]:
            return graph.nodes.join(state, "node", "left").select("node", "distance")


def propagate_labels(graph: Graph, num_iterations: int) -> DataFrame:
    """Run synchronous label propagation for ``num_iterations`` and return each ``node``'s ``label``.

    Each node starts with its own id as its label and adopts the incoming label with the highest total weight.
    Ties go to the smallest label.
    """
    state = graph.nodes.select("node", col("node").alias("label"))
    checkpoints = _Checkpoints("labels")
    for step in range(1, num_iterations + 1):
        votes = (
            graph.send(state)
            .groupBy("node", "label")
            .agg(F.sum("weight").alias("votes"))
        )
        state = votes.groupBy("node").agg(most_frequent("label", "votes"))
        if step % _LABEL_STEPS == 0 or step == num_iterations:
            state, _ = checkpoints.save(state)
    return state


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions. Self-loops are not duplicated."""
    a = col("a")
    b = col("b")
    sender = col("sender")
    exploded = links.withColumn(
        "sender", explode(when(a == b, array(a)).otherwise(array(a, b)))
    )
    return exploded.withColumns(
        {"a": sender, "b": when(sender == a, b).otherwise(a)}
    ).drop("sender")


def connected_groups(nodes: DataFrame, links: DataFrame, leader: Column) -> DataFrame:
    """Return each ``node`` with the ``leader`` and ``size`` of its weakly connected component.

    The leader is the node with the smallest value of ``leader``, an expression over the columns of ``nodes``.
    """
    component_id = coalesce("root", "node").alias("group")
    members = materialize(
        nodes.join(connected_components(links), "node", "left").select(
            "node", component_id, leader.alias("precedence")
        ),
        "members",
    )
    leader_agg = min_by("node", "precedence").alias("leader")
    return with_group_size(members, "group", leader_agg).select(
        "node", "leader", "size"
    )


def with_group_size(
    members: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    """Add the ``size`` of each ``node``'s group, plus ``extra_aggs`` that each select one node id from the group."""
    max_id_bytes = F.max(octet_length("node")).alias("longest_id")
    group_stats = members.groupBy(group_col).agg(
        count("*").alias("size"), max_id_bytes, *extra_aggs
    )
    row_bytes = (2 + len(extra_aggs)) * greatest(
        "longest_id", octet_length(group_col)
    ) + _NUMBER_BYTES
    return join_totals(members, group_stats, group_col, "size", "node", row_bytes).drop(
        "longest_id"
    )
