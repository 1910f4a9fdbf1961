"""Geography hierarchies as edge tables: resolution, walks, sampling and checks.

Declarations are rows ``(decl_order, level, parent, children)``.  Level 0 has
parent ``''`` and lists the roots; a declaration at level L lists the children
of a node that sits in some level L-1 list.  For each ``(level, parent)`` only
the declaration with the highest ``decl_order`` counts.  The resolved lists
become the edge relation ``(level, parent, child, ordinal, fanout)``, which is
joined level by level instead of being held in a driver-side map, so a
hierarchy may outgrow the driver.

Each level's edges are broadcast only when a count proves them small; larger
levels use a shuffle join, where adaptive execution splits skewed parents.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synthgrid.functions.draws import keyed_draw
from synthgrid.tables import PATH_COLUMNS

LEAF_LEVEL = 5


def final_declarations(declarations: DataFrame) -> DataFrame:
    """The declaration with the highest ``decl_order`` for each ``(level, parent)``."""
    return (
        declarations.groupBy("level", "parent")
        .agg(F.max_by(F.struct("decl_order", "children"), F.col("decl_order")).alias("d"))
        .select("level", "parent", F.col("d.decl_order").alias("decl_order"), F.col("d.children").alias("children"))
    )


def hierarchy_edges(declarations: DataFrame) -> DataFrame:
    """Parent-to-child lookup relation ``(level, parent, child, ordinal, fanout)``.

    A repeated parent keeps only its last declaration; a child listed twice
    gives two rows with different 0-based ordinals; an empty kept list gives
    no rows.
    """
    final = final_declarations(declarations)
    return final.select(
        "level", "parent",
        F.posexplode("children").alias("ordinal", "child"),
        F.size("children").alias("fanout"),
    ).select("level", "parent", "child", F.col("ordinal").cast("int"), F.col("fanout").cast("int"))


def _child_weights(edges: DataFrame) -> DataFrame:
    """Distinct children per list with the step probability (times listed / list length)."""
    return (
        edges.groupBy("level", "parent", "child")
        .agg(F.count(F.lit(1)).alias("times"), F.first("fanout").alias("fanout"))
        .select("level", "parent", "child", (F.col("times") / F.col("fanout")).alias("step_p"))
    )


def hierarchy_paths(declarations: DataFrame) -> DataFrame:
    """Every distinct root-to-leaf path of the final lists with its draw probability.

    The probability is the product, in level order, of each step's
    ``(times the label is listed) / (list length)``.  Paths that stop at a
    node without a (non-empty) final list are not output.
    """
    edges = hierarchy_edges(declarations)
    weights = _child_weights(edges)
    paths = weights.where(F.col("level") == 0).select(
        F.col("child").alias(PATH_COLUMNS[0]), F.col("step_p").alias("probability")
    )
    for level in range(1, LEAF_LEVEL + 1):
        step = weights.where(F.col("level") == level).select(
            F.col("parent").alias("_parent"), F.col("child").alias(PATH_COLUMNS[level]), "step_p"
        )
        paths = paths.join(step, paths[PATH_COLUMNS[level - 1]] == step["_parent"], "inner").select(
            *PATH_COLUMNS[:level + 1], (F.col("probability") * F.col("step_p")).alias("probability")
        )
    return paths.select(*PATH_COLUMNS, "probability")


def reachable_nodes(declarations: DataFrame) -> DataFrame:
    """Nodes reachable from the level-0 list: ``(level, node)``, level of the list holding it."""
    edges = hierarchy_edges(declarations)
    reached = edges.where(F.col("level") == 0).select(F.lit(0).alias("level"), F.col("child").alias("node")).distinct()
    frontier = reached
    for level in range(1, LEAF_LEVEL + 1):
        step = edges.where(F.col("level") == level).select(F.col("parent").alias("_parent"), "child")
        frontier = (
            frontier.join(step, frontier["node"] == step["_parent"], "inner")
            .select(F.lit(level).alias("level"), F.col("child").alias("node"))
            .distinct()
        )
        reached = reached.unionByName(frontier)
    return reached


def location_id_collisions(declarations: DataFrame) -> DataFrame:
    """Location ids that end two or more distinct paths, with their paths' total probability.

    The list of probabilities per id is bounded by the paths ending there.
    """
    return (
        hierarchy_paths(declarations)
        .groupBy("loc_id")
        .agg(
            F.count(F.lit(1)).alias("paths"),
            F.array_sort(F.collect_list("probability")).alias("_ps"),
            F.count_distinct("premise_id").alias("premises"),
        )
        .where(F.col("paths") >= 2)
        # Summed smallest first, a fixed order, so the result does not depend on the data layout.
        .select("loc_id", F.col("paths").cast("bigint"),
                F.aggregate("_ps", F.lit(0.0), lambda acc, p: acc + p).alias("probability"),
                F.col("premises").cast("bigint"))
    )


def unreachable_declarations(declarations: DataFrame) -> DataFrame:
    """Declarations that cannot affect sampling: superseded, or naming an unreachable parent."""
    latest = Window.partitionBy("level", "parent")
    reach = reachable_nodes(declarations).select(
        (F.col("level") + 1).alias("_level"), F.col("node").alias("_node"), F.lit(True).alias("_reached")
    )
    marked = declarations.select(
        "decl_order", "level", "parent",
        (F.col("decl_order") < F.max("decl_order").over(latest)).alias("superseded"),
    )
    joined = marked.join(
        reach, (marked["level"] == reach["_level"]) & (marked["parent"] == reach["_node"]), "left"
    )
    reachable = (F.col("level") == 0) | F.col("_reached").isNotNull()
    return joined.where(F.col("superseded") | ~reachable).select(
        "decl_order", "level", "parent",
        F.when(F.col("superseded"), F.lit("superseded")).otherwise(F.lit("unreachable")).alias("status"),
    )


def hierarchy_validation(declarations: DataFrame) -> DataFrame:
    """Faults among reachable nodes: ``no_children``, ``shared_child``, ``repeated_child``."""
    edges = hierarchy_edges(declarations)
    reach = reachable_nodes(declarations)
    parents = edges.select(
        (F.col("level") - 1).alias("level"), F.col("parent").alias("node"), F.lit(True).alias("_has")
    ).distinct()
    no_children = (
        reach.where(F.col("level") < LEAF_LEVEL)
        .join(parents, ["level", "node"], "left_anti")
        .select("level", "node", F.lit("no_children").alias("issue"))
    )
    # Final lists that hold a reachable node, counted per (list, node).
    reached_children = reach.select("level", F.col("node").alias("child"))
    per_parent = (
        edges.join(reached_children, ["level", "child"], "left_semi")
        .groupBy("level", "child", "parent").agg(F.count(F.lit(1)).alias("times"))
    )
    shared = (
        per_parent.groupBy("level", "child").agg(F.count(F.lit(1)).alias("parents"))
        .where(F.col("parents") >= 2)
        .select("level", F.col("child").alias("node"), F.lit("shared_child").alias("issue"))
    )
    repeated = (
        per_parent.where(F.col("times") >= 2)
        .select("level", F.col("child").alias("node"), F.lit("repeated_child").alias("issue"))
        .distinct()
    )
    return no_children.unionByName(shared).unionByName(repeated)


def sample_hierarchy(
    df: DataFrame,
    edges: DataFrame,
    *,
    key: str,
    seed: int,
    levels: Sequence[str] = PATH_COLUMNS,
    tag: str = "level",
) -> DataFrame:
    """Give each row a root-to-leaf path, one uniform list position per level.

    Level L picks position ``draw(seed, tag+L, key) mod fanout`` of the list of
    the label chosen at level L-1, so a child listed twice is twice as likely
    and paths are not uniform over leaves.  Each level is two equi-joins on
    unique keys (the parent's fanout, then ``(parent, ordinal)``), never an
    expansion to all children.  Reaching a node with no final list raises.
    """
    out = df
    for level, name in enumerate(levels):
        level_edges = edges.where(F.col("level") == level)
        fanouts = level_edges.select(F.col("parent").alias("_fp"), F.col("fanout").alias("_fanout")).distinct()
        picks = level_edges.select(
            F.col("parent").alias("_pp"), F.col("ordinal").alias("_po"), F.col("child").alias(name)
        )
        parent = F.lit("") if level == 0 else F.col(levels[level - 1])
        out = out.withColumn("_parent", parent)
        out = out.join(fanouts, out["_parent"] == fanouts["_fp"], "left").drop("_fp")
        ordinal = F.when(
            F.col("_fanout").isNull(),
            F.raise_error(F.concat(F.lit(f"no children declared at level {level} for "), F.col("_parent"))),
        ).otherwise(F.pmod(keyed_draw(seed, f"{tag}{level}", F.col(key)), F.col("_fanout")).cast("int"))
        out = out.withColumn("_ordinal", ordinal)
        out = out.join(picks, (out["_parent"] == picks["_pp"]) & (out["_ordinal"] == picks["_po"]), "inner")
        out = out.drop("_pp", "_po", "_parent", "_fanout", "_ordinal")
    return out
