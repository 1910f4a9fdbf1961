"""Two copies of readings, made up and altered by the tests, against a count of all rows."""

import collections
import datetime as dt
import random

import pytest

from synthgrid.plans import copies
from synthgrid.tables import READINGS_SCHEMA

T0 = dt.datetime(2026, 1, 1)


def reading(i, minutes, value="1.000000", remark=None, config="c"):
    moment = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    return (i, 1, moment, config, "m", 1, value, "RM", "CUMT", remark)


def differences(spark, first, second):
    frames = [spark.createDataFrame(rows, READINGS_SCHEMA) for rows in (first, second)]
    rows = copies.readings_differences(*frames).collect()
    assert len({tuple(row)[:-2] for row in rows}) == len(rows)
    return {tuple(row)[:-2]: (row.first_rows, row.second_rows) for row in rows}


def test_every_change_is_found(spark):
    choice = random.Random(5)
    first = [reading(i, choice.choice([None, *range(0, 9000, 7)])) for i in range(3000)]
    first += first[:40] + [first[50]] * 500
    second = list(first)
    for i in choice.sample(range(3000), 60):
        second[i] = choice.choice([
            reading(i, 3, "2.000000"), reading(i, None), reading(i, 20_000), reading(i + 10_000, 5), first[i - 1]])
    second = second[30:] + second[-3:]
    choice.shuffle(second)
    a, b = collections.Counter(first), collections.Counter(second)
    want = {row: (a[row], b[row]) for row in a | b if a[row] != b[row]}
    assert len(want) > 60 and differences(spark, first, second) == want


@pytest.mark.parametrize("rows", [[], [reading(1, 0)], [reading(1, None), reading(1, None), reading(2, 5)]])
def test_equal_and_empty_copies(spark, rows):
    assert differences(spark, rows, rows[::-1]) == {}
    counts = collections.Counter(rows)
    assert differences(spark, rows, []) == {row: (n, 0) for row, n in counts.items()}
    assert differences(spark, [], rows) == {row: (0, n) for row, n in counts.items()}


def test_a_value_that_moves_to_another_column(spark):
    old, new = reading(1, 0, value="x", remark=None), reading(1, 0, value=None, remark="x")
    assert differences(spark, [old], [new]) == {old: (1, 0), new: (0, 1)}
