"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from spokelake.operators.skew import salted_join
from spokelake.session import materialize, materialize_with_metrics, release

_STAR_LINKS = 10_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``a``, ``b``) edge list with the smallest node in its component as ``root``.

    Self-loops are ignored. Each iteration redirects edges towards smaller nodes without adding any, until every
    component is a star. Clusters converge in a few iterations and chains in a logarithmic number. Each iteration is
    materialized to scratch storage, and the previous one is then released.
    """
    a, b, node = col("a"), col("b"), col("node")
    oriented_links = links.filter(a != b).select(
        greatest(a, b).alias("a"), least(a, b).alias("b")
    )
    links = materialize(oriented_links.distinct(), "links")
    while True:
        nodes, metrics = materialize_with_metrics(
            _aggregate_neighbourhoods(links),
            "neighbourhoods",
            unsettled=count_if((col("root") != node) & (col("root") != col("highest"))),
            most_below=F.max("below"),
        )
        if not metrics["unsettled"]:
            release(links)
            return nodes.select("node", "root")
        next_links = _small_stars(
            _large_stars(links, nodes), math.ceil(metrics["most_below"] / _STAR_LINKS)
        )
        previous_links = links
        links = materialize(next_links.distinct(), "links")
        release(previous_links, nodes)


def _aggregate_neighbourhoods(links: DataFrame) -> DataFrame:
    adjacency = links.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    return adjacency.groupBy("node").agg(
        F.min(least("node", "other")).alias("root"),
        F.max("other").alias("highest"),
        count_if(col("other") < col("node")).alias("below"),
        count_if(col("other") > col("node")).alias("above"),
    )


def _large_stars(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = salted_join(
        links,
        nodes.selectExpr("node AS b", "root", "above"),
        "b",
        "above",
        spread_by="a",
    )
    return joined.selectExpr("a", "root AS b")


def _small_stars(links: DataFrame, n_buckets: int) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum, within each of ``n_buckets`` salt buckets."""
    a, b = col("a"), col("b")
    min_neighbour = F.min(b).over(
        Window.partitionBy(a, pmod(xxhash64(b), lit(n_buckets)))
    )
    return links.select(
        when(b == min_neighbour, a).otherwise(b).alias("a"), min_neighbour.alias("b")
    )
