"""Finds the rows in which two copies of the readings differ.

Digests of groups of rows tell where the copies differ.  Each level cuts only the groups that differ into smaller
ones, so that in the end hardly more than the differing rows themselves are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint
from synthgrid.functions import draws

#: How many parts each level makes of a day; every number is a multiple of the one before.
LEVELS = (64, 1 << 18)
_PIECES = (0, 22, 44)


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("reading_id"), F.lit(parts))


def _differing(rows: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """``(day, part)`` of each group of rows that the copies do not share; ``side`` is 1 for one copy and -1 for the other.

    A digest is a sum of row hashes, so the rows that both hold cancel out.  Hashes are summed in pieces of 22 bits, which
    stay in range for 2**41 rows.
    """
    # The hash passes over nulls, so it also takes in which columns are null.
    nulls = F.concat(*[F.col(name).isNull().cast("int").cast("string") for name in columns])
    piece = lambda shift: F.shiftrightunsigned("_hash", shift).bitwiseAND(F.lit((1 << 22) - 1))
    sums = {"_rows": F.sum("side"), **{f"_sum{shift}": F.sum(F.col("side") * piece(shift)) for shift in _PIECES}}
    return (
        rows.withColumn("_hash", F.xxhash64(*columns, nulls))
        .groupBy(F.to_date("read_dttm").alias("day"), _part(parts).alias("part"))
        .agg(*[value.alias(name) for name, value in sums.items()])
        .where(" or ".join(f"{name} <> 0" for name in sums)).select("day", "part")
    )


def _within(rows: DataFrame, groups: DataFrame, parts: int) -> DataFrame:
    """The ``rows`` of the given groups; the range of days reaches the scan, which skips files and row groups by it."""
    first, last, undated = groups.agg(F.min("day"), F.max("day"), F.max(F.col("day").isNull())).first()
    chosen = F.col("read_dttm").isNull() if undated else F.lit(False)
    if first is not None:
        chosen |= F.col("read_dttm") >= draws.ntz_literal(f"{first}T00:00:00")
        chosen &= F.col("read_dttm").isNull() | (F.col("read_dttm") < draws.ntz_literal(f"{last + dt.timedelta(1)}T00:00:00"))
    same = F.to_date("r.read_dttm").eqNullSafe(F.col("g.day")) & (_part(parts) == F.col("g.part"))
    return rows.where(chosen).alias("r").join(groups.alias("g"), same, "left_semi")


def readings_differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Each different row that one copy holds more often, with ``first_rows`` and ``second_rows``, its number in either.

    An altered reading has two rows, its old and its new form.  Nulls are equal.  Equal copies give no rows.
    """
    columns = first.columns
    rows = first.withColumn("side", F.lit(1)).union(second.select(columns).withColumn("side", F.lit(-1)))
    chosen = rows
    for parts in LEVELS:
        groups = reliable_checkpoint(_differing(chosen, columns, parts))
        chosen = _within(rows, groups, parts)
    held = lambda side: F.count_if(F.col("side") == side)
    return (
        chosen.groupBy(*columns).agg(held(1).alias("first_rows"), held(-1).alias("second_rows"))
        .where("first_rows <> second_rows")
    )
