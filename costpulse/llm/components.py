"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpulse.llm.storage import stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as the links (a, b): from each node to the smallest it reaches."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = places[: len(a)], places[len(a) :]
    low = np.arange(len(nodes))
    while True:
        before = low.copy()
        least = np.minimum(low[i], low[j])
        np.minimum.at(low, i, least)
        np.minimum.at(low, j, least)
        low = low[low]
        if np.array_equal(low, before):
            moved = np.flatnonzero(low != np.arange(len(nodes)))
            return nodes[moved], nodes[low[moved]]


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node next to it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").where("b > a").selectExpr("b as a", "least(a, least) as b")


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").selectExpr("b as a", "least as b")
    return moved.union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of one ordered type).

    The component is its smallest node. Self-links, repeated links and links with
    null add nothing: a node without any other link is absent from the result.
    Alternating large and small stars keep at most as many links as there were and
    reach stars in a number of rounds that grows with the logarithm of the size;
    each round is written to shared storage.
    """
    a, b = links.columns
    current = stored(
        links.where(f"`{a}` != `{b}`").selectExpr(f"greatest(`{a}`, `{b}`) as a", f"least(`{a}`, `{b}`) as b").distinct(),
        "links",
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return current.toDF("node", "component").union(
                current.select(F.col("b"), F.col("b")).distinct()
            )
        before = state
        current = stored(_small_star(_large_star(current).distinct()).distinct(), "links")
