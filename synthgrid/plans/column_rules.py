"""Finds which columns of a table determine which others.

A rule that fails among a few rows fails in the whole table.  So all candidate rules come from a small sample, where
the whole lattice of column sets is searched at once; Spark tests them on all rows, and the rows that break one join
the sample.  This ends when every candidate holds, with exactly the smallest rules that hold everywhere.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint
from synthgrid.plans.analytics import distinct_meters
from synthgrid.tables import REGISTER_COLUMNS, load

SAMPLE_ROWS = 1_000
#: The lattice has two to this power of column sets.
MOST_COLUMNS = 20
_TESTS_A_JOB = 400


def smallest_determinants(sample: list[list[str]], columns: int) -> set[tuple[int, int]]:
    """``(determinants as bits, dependent)`` of every rule that holds in ``sample`` and in no part of its determinants."""
    codes = np.stack([np.unique([row[c] for row in sample], return_inverse=True)[1] for c in range(columns)], axis=1)
    agree = set()
    for i, row in enumerate(codes):
        equal = (codes[i + 1 :] == row) @ (1 << np.arange(columns))
        agree.update(np.unique(equal).tolist())
    sets = np.arange(1 << columns)
    rules = set()
    for dependent in range(columns):
        broken = np.zeros(len(sets), bool)
        broken[[s for s in agree if not s >> dependent & 1]] = True
        for bit in range(columns):  # what fails for a set fails for each of its parts
            lower = sets[sets >> bit & 1 == 0]
            broken[lower] |= broken[lower | 1 << bit]
        holds = ~broken & (sets >> dependent & 1 == 0)
        smallest = holds.copy()
        for bit in range(columns):
            upper = sets[sets >> bit & 1 == 1]
            smallest[upper] &= ~holds[upper ^ 1 << bit]
        rules |= {(int(s), dependent) for s in sets[smallest]}
    return rules


def _tested(rows: DataFrame, tests: list[tuple[int, list[int]]], columns: int) -> DataFrame:
    """Each row once for each ``(determinants as bits, dependents)``: a hash of the determinants' values and one of the dependents'.

    The determinants get 128 bits, so that no two different groups of rows are taken for one.
    """
    array = lambda members: f"cast(array({', '.join(map(str, members))}) as array<int>)"
    listed = ", ".join(f"struct({i} as test, {array(c for c in range(columns) if s >> c & 1)} as members, {array(fixed)} as dependents)"
                       for i, (s, fixed) in enumerate(tests))
    values = lambda places: F.transform(places, lambda c: F.get("codes", c))
    return rows.withColumn("t", F.explode(F.expr(f"array({listed})"))).select(
        "codes", "t.test", F.xxhash64(F.lit(1), values("t.members")).alias("h0"),
        F.xxhash64(F.lit(2), values("t.members")).alias("h1"), F.xxhash64(values("t.dependents")).alias("value"))


def column_rules(table: DataFrame) -> DataFrame:
    """``(determinants, dependent)`` of each smallest rule that holds in all rows of ``table``, nulls being equal.

    Rules whose determinants differ in all rows are left out, as they fix every column anyway.  Each round tests all
    open candidates in one pass over narrow hashes, those with the same determinants together: if they fail, the rows
    that show it leave fewer candidates to the next round.
    """
    names, spark = table.columns, table.sparkSession
    if len(names) > MOST_COLUMNS:
        raise ValueError(f"{len(names)} columns: at most {MOST_COLUMNS} can be searched")
    codes = F.array(*[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in names])
    rows = reliable_checkpoint(table.select(codes.alias("codes")))
    sample = [r.codes for r in rows.orderBy(F.xxhash64("codes"), "codes").limit(SAMPLE_ROWS).collect()]
    members = lambda s: [i for i in range(len(names)) if s >> i & 1]
    holding: dict[tuple[int, int], bool] = {}
    while sample:
        rules = smallest_determinants(sample, len(names))
        new = sorted(rules - set(holding))
        if not new:
            chosen = [(",".join(names[c] for c in members(s)), names[a]) for s, a in rules if not s or not holding[s, a]]
            return spark.createDataFrame(chosen, "determinants string, dependent string")
        open_rules: dict[int, list[int]] = {}
        for determinants, dependent in new:
            open_rules.setdefault(determinants, []).append(dependent)
        tests = list(open_rules.items())
        for first in range(0, len(tests), _TESTS_A_JOB):
            part = tests[first : first + _TESTS_A_JOB]
            groups = _tested(rows, part, len(names)).groupBy("test", "h0", "h1").agg(
                F.min("value").alias("low"), F.max("value").alias("high"), F.count(F.lit(1)).alias("n"))
            clash = F.when(F.col("low") < F.col("high"), F.struct("h0", "h1", "low", "high"))
            found = groups.groupBy("test").agg(F.max("n").alias("n"), F.min(clash).alias("one"), F.max(clash).alias("other")).collect()
            holding |= {(part[r.test][0], a): r.n == 1 for r in found if r.one is None for a in part[r.test][1]}
            broken = {(r.test, *clash) for r in found if r.one is not None for clash in (r.one, r.other)}
            if broken:  # at most four rows for each test that fails
                keys = spark.createDataFrame(sorted(broken), "test int, h0 bigint, h1 bigint, low bigint, high bigint")
                pairs = _tested(rows, part, len(names)).join(F.broadcast(keys), ["test", "h0", "h1"]).where("value in (low, high)")
                sample += [r.codes for r in pairs.groupBy("test", "h0", "value").agg(F.min("codes").alias("codes")).collect()]
    return spark.createDataFrame([], "determinants string, dependent string")


def register_column_rules_job(spark: SparkSession, d: str) -> DataFrame:
    """Which columns of the meter register determine which others; repeated meters count once."""
    return column_rules(distinct_meters(load(spark, d, "meter_register"), *REGISTER_COLUMNS))
