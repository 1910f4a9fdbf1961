"""Projection, join, distinct and ordering operators over whole tables."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synthgrid.operators.indexing import row_index


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name every column by position; the list must match the column count."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def move_column_first(df: DataFrame, name: str) -> DataFrame:
    """Put column ``name`` first and keep the order of the others (exact name match)."""
    if name not in df.columns:
        raise ValueError(f"unknown column {name!r}")
    rest = [c for c in df.columns if c != name]
    return df.select(_quoted(name), *[_quoted(c) for c in rest])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns by case-insensitive name; unknown names are ignored."""
    wanted = {n.lower() for n in names}
    return df.select(*[_quoted(c) for c in df.columns if c.lower() not in wanted])


def constant_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add ``name`` holding ``value`` on every row, replacing a column of that name."""
    return df.withColumn(name, F.lit(value))


def enrich_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                drop: Sequence[str] = ()) -> DataFrame:
    """Inner equi-join of a fact to a dimension on differently named keys.

    The key comparison is exact: no trimming or case folding.  A fact row
    matching k dimension rows appears k times; null keys never match.  The
    listed helper columns are dropped afterwards.  Adaptive execution broadcasts a
    small dimension by its measured size and splits the partitions of hot keys.
    """
    joined = fact.join(dim, fact[fact_key] == dim[dim_key], "inner")
    keep = [c for c in joined.columns if c not in set(drop)]
    return joined.select(*[_quoted(c) for c in keep])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows comparing all columns; nulls compare equal."""
    return df.distinct()


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """One row: the row count and the distinct row count (null-safe, all columns).

    Duplicates are removed with a hash aggregate keyed on all columns, whose
    map-side partial aggregation collapses copies before the shuffle.  The
    per-key copy counts are then summed, so both numbers come from one pass.
    """
    keyed = df.groupBy(*[_quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return keyed.agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"), "distinct_rows")


def global_sort(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort all rows by a total order (a range-partitioned parallel sort)."""
    return df.orderBy(*order_by)


def first_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """The first n rows of an order: a top-k that keeps only n rows per task."""
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    return df.orderBy(*order_by).limit(n)


def zip_by_position(left: DataFrame, right: DataFrame, *, left_order: Sequence[Column | str],
                    right_order: Sequence[Column | str]) -> DataFrame:
    """Pair row i of ``left`` with row i of ``right`` under explicit total orders.

    The result is as long as the shorter side, left columns first.  Both sides
    get a parallel row index and are joined on it.
    """
    a = row_index(left, left_order, "_zip_ix")
    b = row_index(right, right_order, "_zip_ix")
    joined = a.join(b, "_zip_ix", "inner")
    return joined.select(*[_quoted(c) for c in left.columns], *[_quoted(c) for c in right.columns])
