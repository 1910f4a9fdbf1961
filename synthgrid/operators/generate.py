"""Seeded table and column generators.

A table of n rows is ``spark.range(n)``: the row id is the key of every draw,
so each column is a pure built-in expression of ``(seed, column tag, row id)``
and the rows are identical for any partition count, retry or time zone.
Column generators add one drawn column to an existing table keyed by one of
its columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synthgrid.functions import draws

# A column spec maps (seed, tag, key column) to a column expression.
ColumnSpec = Callable[[int, str, Column], Column]


@dataclass(frozen=True)
class StringSpec:
    length: int
    alphabet: str = draws.ALPHANUMERIC

    def __call__(self, seed: int, tag: str, key: Column) -> Column:
        return draws.draw_string(seed, tag, key, self.length, self.alphabet)


@dataclass(frozen=True)
class DigitSpec:
    length: int
    radix: int = 10

    def __call__(self, seed: int, tag: str, key: Column) -> Column:
        return draws.draw_digits(seed, tag, key, self.length, self.radix)


@dataclass(frozen=True)
class DecimalSpec:
    lo: str = "111111111111111"
    hi: str = "1000000000000000"

    def __call__(self, seed: int, tag: str, key: Column) -> Column:
        return draws.draw_decimal(seed, tag, key, self.lo, self.hi)


@dataclass(frozen=True)
class TimestampSpec:
    start: object
    end: object

    def __call__(self, seed: int, tag: str, key: Column) -> Column:
        return draws.draw_timestamp(seed, tag, key, self.start, self.end)


@dataclass(frozen=True)
class ConstantSpec:
    value: object
    type_name: str | None = None

    def __call__(self, seed: int, tag: str, key: Column) -> Column:
        col = F.lit(self.value)
        return col.cast(self.type_name) if self.type_name else col


def generate_table(
    spark: SparkSession,
    n: int,
    columns: Mapping[str, ColumnSpec],
    *,
    seed: int,
    key_name: str = "row_id",
    tag_prefix: str = "",
    num_partitions: int | None = None,
) -> DataFrame:
    """An n-row table with ``key_name`` = 0..n-1 and one drawn column per spec.

    Each column's tag is its name (after ``tag_prefix``), so columns are drawn
    independently.  n = 0 gives an empty table with the full schema.
    """
    if n < 0:
        raise ValueError(f"row count must be >= 0, got {n}")
    base = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(0, n)
    key = F.col("id")
    return base.select(
        key.alias(key_name),
        *[spec(seed, tag_prefix + name, key).alias(name) for name, spec in columns.items()],
    )


def add_drawn_column(df: DataFrame, name: str, spec: ColumnSpec, *, key: str, seed: int, tag: str | None = None) -> DataFrame:
    """Append (or replace) column ``name`` drawn from ``seed`` and the row's ``key``."""
    return df.withColumn(name, spec(seed, tag or name, F.col(key)))


def synth_string_column(df: DataFrame, name: str, *, key: str, seed: int, length: int,
                        alphabet: str = draws.ALPHANUMERIC) -> DataFrame:
    """Fixed-length text, each character uniform over ``alphabet``."""
    return add_drawn_column(df, name, StringSpec(length, alphabet), key=key, seed=seed)


def synth_digit_code_column(df: DataFrame, name: str, *, key: str, seed: int, length: int,
                            radix: int = 10) -> DataFrame:
    """Fixed-length codes over digits 0..radix-1 that keep leading zeros."""
    return add_drawn_column(df, name, DigitSpec(length, radix), key=key, seed=seed)


def synth_decimal_column(df: DataFrame, name: str, *, key: str, seed: int,
                         lo: str = "111111111111111", hi: str = "1000000000000000") -> DataFrame:
    """Uniform ``decimal(21,6)`` measurements in ``[lo, hi)``."""
    return add_drawn_column(df, name, DecimalSpec(str(lo), str(hi)), key=key, seed=seed)


def synth_timestamp_column(df: DataFrame, name: str, *, key: str, seed: int, start, end) -> DataFrame:
    """Uniform whole-second ``timestamp_ntz`` values in ``[start, end)``."""
    return add_drawn_column(df, name, TimestampSpec(start, end), key=key, seed=seed)
