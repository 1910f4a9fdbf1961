"""A generated geography of any size, shaped like the declared one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synthgrid.functions import draws
from synthgrid.operators.hierarchy import LEAF_LEVEL, hierarchy_edges, reachable_nodes
from synthgrid.tables import load

SEED = 42


def list_lengths(declarations: DataFrame) -> dict[int, list[tuple[int, int]]]:
    """Per level, how often each length occurs among the final lists of reachable parents."""
    lists = hierarchy_edges(declarations).where("level > 0").select("level", "parent", "fanout").distinct()
    parents = reachable_nodes(declarations).select((F.col("level") + 1).alias("level"), F.col("node").alias("parent"))
    counted = lists.join(parents, ["level", "parent"], "left_semi").groupBy("level", "fanout").count()
    lengths: dict[int, list[tuple[int, int]]] = {}
    # One small row per level and distinct length.
    for level, fanout, count in sorted(tuple(r) for r in counted.collect()):
        lengths.setdefault(level, []).append((fanout, count))
    return lengths


def geography_growth(spark: SparkSession, declarations: DataFrame, n: int = 1000, *, seed: int) -> DataFrame:
    """``(level, parent, child, ordinal, fanout)`` of a new hierarchy with ``n`` regions.

    Each label draws its number of children from the lengths of the declared lists of that level.  A label is its
    parent's label and its own position, so none occurs twice and every label leads down to the last level.
    """
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    lengths = list_lengths(declarations)
    absent = [level for level in range(1, LEAF_LEVEL + 1) if level not in lengths]
    if n and absent:
        raise ValueError(f"no reachable list to learn from at level {absent[0]}")
    edges = spark.range(n).select(
        F.lit(0).alias("level"), F.lit("").alias("parent"), F.concat(F.lit("G"), F.col("id")).alias("child"),
        F.col("id").cast("int").alias("ordinal"), F.lit(n).cast("int").alias("fanout"))
    grown = edges
    for level in range(1, LEAF_LEVEL + 1) if n else ():
        total = sum(count for _, count in lengths[level])
        place = F.pmod(draws.keyed_draw(seed, f"geography.level{level}", F.col("parent")), F.lit(total))
        fanout, below = F.lit(lengths[level][-1][0]), total
        for length, count in reversed(lengths[level]):
            fanout = F.when(place < below, length).otherwise(fanout)
            below -= count
        sized = edges.select(F.col("child").alias("parent")).withColumn("fanout", fanout.cast("int"))
        edges = sized.select(
            F.lit(level).alias("level"), "parent", "fanout", F.explode(F.sequence(F.lit(0), F.col("fanout") - 1)).alias("ordinal")
        ).select("level", "parent", F.concat_ws(".", "parent", "ordinal").alias("child"), "ordinal", "fanout")
        grown = grown.unionByName(edges)
    return grown


def geography_growth_job(spark: SparkSession, d: str) -> DataFrame:
    """1,000 regions shaped like the given declarations (seed 42)."""
    return geography_growth(spark, load(spark, d, "geo_declarations"), seed=SEED)
