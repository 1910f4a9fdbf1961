"""Connected components: of a link table by alternating star contractions, and of a block of links in a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Per ``a``: link every neighbour ``b``, and ``a`` itself, to the smallest node among them.

    The minimum is aggregated before the shuffle and joined back, so that a
    node with very many neighbours is never gathered in one group.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("low")
    )
    return links.join(smallest, F.col("a") == F.col("node")).select("a", "b", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is its smallest node.

    Every round writes its links to the checkpoint folder.  The number of rounds
    grows with the logarithm of the longest chain.
    """
    links = reliable_checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _toward_smallest(large)
        links = reliable_checkpoint(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select("a", F.col("low").alias("b")))
            .where("a <> b")
            .distinct()
        )
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())


def block_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as links ``a[i]``-``b[i]``, with one link from each node to its group's smallest."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = index[: len(a)], index[len(a) :]
    group = np.arange(len(nodes))
    while len(a):
        low = np.minimum(group[a], group[b])
        before = group.copy()
        for ends in (a, b):
            np.minimum.at(group, group[ends], low)
            np.minimum.at(group, ends, low)
        group = group[group]
        if (group == before).all():
            break
    linked = np.flatnonzero(group != np.arange(len(nodes)))
    return nodes[linked], nodes[group[linked]]
