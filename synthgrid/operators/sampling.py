"""Seeded draws of foreign keys and reproducible Bernoulli samples."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synthgrid.functions.draws import draw_unit, keyed_draw
from synthgrid.operators.indexing import value_pool


def sample_foreign_key(
    df: DataFrame,
    source: DataFrame,
    column: str,
    name: str,
    *,
    key: str,
    seed: int,
    pool_order: Sequence[str] | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Give each row of ``df`` a value of ``source[column]`` drawn uniformly over source rows.

    The source column becomes a dense pool ``(ix, value)`` (repeats kept, so a
    value held by two rows is twice as likely); each row draws
    ``draw(seed, tag, key) mod R`` and is equi-joined to the pool on that
    position.  Draws are uniform, so the join has no hot key.  An empty pool is
    an error rather than a silent empty result.
    """
    order = list(pool_order) if pool_order else [column]
    pool, size = value_pool(source, column, order)
    if size == 0:
        raise ValueError(f"cannot draw {name!r}: the pool of {column!r} is empty")
    position = F.pmod(keyed_draw(seed, tag or name, F.col(key)), F.lit(size))
    drawn = df.withColumn("_pool_ix", position)
    # Rows made by explode look few to the planner, which would gather all of them on the driver to broadcast them.
    values = pool.withColumnRenamed("ix", "_pool_ix").withColumnRenamed("value", name).hint("merge")
    joined = drawn.join(values, "_pool_ix", "inner")
    return joined.drop("_pool_ix")


def keep_with_probability(df: DataFrame, fraction: float, *, key: str, seed: int, tag: str = "sample") -> DataFrame:
    """Keep each distinct ``key`` with probability ``fraction``, independently.

    The decision depends only on seed and key, so copies of a row are kept or
    dropped together and the sample does not change with partitioning.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return df.where(draw_unit(seed, tag, F.col(key)) < F.lit(fraction))
