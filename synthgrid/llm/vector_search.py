"""Exact top-k search by inner product with a pair of cover trees.

Queries and candidates are dealt into blocks.  Every pair of blocks is one task, which indexes both sides
by a cover tree and descends the trees together.  A pair of nodes is pruned when the
best score that their centres and covering radii allow lies below the worst k-th score of the
node's queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint

QUERY_ROWS, CANDIDATE_ROWS = 2048, 8192
LEAF = 64
BRANCHES = 16
SHRINK = 0.6


class Node(NamedTuple):
    """Rows ``low`` to ``high`` of a reordered block, all within ``radius`` of ``centre``."""

    low: int
    high: int
    centre: np.ndarray
    radius: float
    children: list["Node"]


def quantised(vector: Column, scale: int = 1024) -> Column:
    """Each component as ``floor(scale * x)``; null if the vector is null or holds a null or non-finite component."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(vector.isNotNull() & ~F.coalesce(F.exists(numbers, bad), F.lit(True)), F.transform(numbers, lambda x: F.floor(x * scale)))


def cover_tree(points: np.ndarray) -> tuple[Node, np.ndarray]:
    """A tree over ``points`` and the order in which its nodes hold them.

    The centres of a node's children are chosen furthest first, until all its points lie within the child
    radius of one or ``BRANCHES`` are found; each point goes to its nearest centre.
    """
    order = np.arange(len(points))

    def build(low: int, high: int, centre: np.ndarray) -> Node:
        rows = order[low:high]
        away = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
        radius = float(away.max())
        if high - low <= LEAF or radius == 0:
            return Node(low, high, centre, radius, [])
        own, seed, centres = points[rows], int(away.argmax()), []
        nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
        while len(centres) < BRANCHES and nearest[seed] > (radius * SHRINK) ** 2:
            apart = ((own - own[seed]) ** 2).sum(axis=1)
            owner[apart < nearest] = len(centres)
            centres.append(own[seed])
            nearest = np.minimum(nearest, apart)
            seed = int(nearest.argmax())
        order[low:high] = rows[np.argsort(owner, kind="stable")]
        cuts = low + np.concatenate([[0], np.cumsum(np.bincount(owner))])
        return Node(low, high, centre, radius, [build(a, b, c) for a, b, c in zip(cuts.tolist(), cuts[1:].tolist(), centres)])

    return build(0, len(points), points.mean(axis=0)), order


def top_scores(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query in one pair of blocks, never the query itself; ties to the smaller id."""
    exact = np.abs(queries).max(initial=0).astype(float) * np.abs(points).max(initial=0).astype(float) * queries.shape[1] < 2**52
    left, right = queries.astype(np.float64), points.astype(np.float64)
    (query_root, query_order), (root, order) = cover_tree(left), cover_tree(right)
    left, right = left[query_order], right[order]
    own, names = query_ids[query_order], ids[order]
    lowest = np.iinfo(np.int64).min
    best = np.full((len(own), k), lowest)
    best_ids = np.full((len(own), k), np.iinfo(np.int64).max)
    wide_queries, wide_points = queries[query_order], points[order]

    def bound(a: Node, b: Node) -> float:
        size_a, size_b = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
        return a.centre @ b.centre + a.radius * size_b + b.radius * size_a + a.radius * b.radius

    def compare(a: Node, b: Node) -> None:
        rows, some = slice(a.low, a.high), slice(b.low, b.high)
        score = (left[rows] @ right[some].T).astype(np.int64) if exact else wide_queries[rows] @ wide_points[some].T
        label = np.broadcast_to(names[some], score.shape)
        score = np.where(label == own[rows][:, None], lowest, score)
        score = np.concatenate([best[rows], score], axis=1)
        label = np.concatenate([best_ids[rows], label], axis=1)
        top = np.lexsort((label, -np.maximum(score, lowest + 1)), axis=1)[:, :k]
        best[rows], best_ids[rows] = np.take_along_axis(score, top, 1), np.take_along_axis(label, top, 1)

    stack = [(query_root, root)]
    while stack:
        a, b = stack.pop()
        limit = bound(a, b)
        if limit + 1e-9 * abs(limit) + 1 < best[a.low : a.high, -1].min():
            continue
        if not a.children and not b.children:
            compare(a, b)
        else:
            pairs = [(x, y) for x in a.children or [a] for y in b.children or [b]]
            stack += sorted(pairs, key=lambda pair: bound(*pair))
    rows, rank = np.nonzero(best > lowest)
    return pd.DataFrame({"query_id": own[rows], "vec_id": best_ids[rows, rank], "score": best[rows, rank]})


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query, itself excluded.

    Both tables have ``vec_id`` and ``vector array<bigint>`` of one length; rows where either is null take no part.
    Ties go to the smaller vec_id.  Repeated query ids count once.  If a table is empty, there are no rows.
    """
    tidy = lambda rows: rows.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    queries = reliable_checkpoint(tidy(queries).dropDuplicates(["vec_id"]))
    candidates = reliable_checkpoint(tidy(candidates))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    blocks = max(1, -(-candidates.count() // CANDIDATE_ROWS))
    everywhere = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    place = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    left = queries.select("vec_id", "vector", place(query_blocks).alias("q"), everywhere(blocks).alias("c"))
    right = candidates.select("vec_id", "vector", everywhere(query_blocks).alias("q"), place(blocks).alias("c"))

    def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return top_scores(
            np.stack(own["vector"].to_numpy()), own["vec_id"].to_numpy(), np.stack(others["vector"].to_numpy()), others["vec_id"].to_numpy(), k
        )

    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
