"""Keyed draws: fixed vectors, partition and time-zone independence, uniformity, errors."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from synthgrid.functions import draws
from synthgrid.operators import generate

# Expected draws for seed 42, tag "x", keys 0..2: the raw 60-bit value, 12
# alphanumerics and a 4-digit code over digits 0-3.
VECTORS = [
    (0, 674245106383443776, "2ZCnKMuUamaK", "0210"),
    (1, 484041811072957956, "EDRnOc5l5cDL", "0222"),
    (2, 267179081465400095, "U48zXLgecGPG", "2110"),
]


def test_draw_vectors(spark):
    key = F.col("id")
    rows = spark.range(3).select(
        "id", draws.keyed_draw(42, "x", key).alias("d"),
        draws.draw_string(42, "x", key, 12).alias("s"),
        draws.draw_digits(42, "x", key, 4, 4).alias("c"),
        draws.draw_timestamp(42, "x", key, dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 11)).alias("t"),
    ).orderBy("id").collect()
    assert [(r.id, r.d, r.s, r.c) for r in rows] == VECTORS
    assert rows[0].t == dt.datetime(2024, 3, 10, 22, 22, 56)


def test_same_rows_for_any_partitioning_and_time_zone(spark):
    specs = {"code": generate.StringSpec(12), "amount": generate.DecimalSpec(),
             "at": generate.TimestampSpec(dt.datetime(2026, 3, 8), dt.datetime(2026, 3, 9))}
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        a = generate.generate_table(spark, 500, specs, seed=9, num_partitions=1).collect()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        b = generate.generate_table(spark, 500, specs, seed=9, num_partitions=7).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert sorted(a) == sorted(b)
    c = generate.generate_table(spark, 500, specs, seed=10).collect()
    assert sorted(a) != sorted(c)


def _chi_square(counts, categories, n):
    expected = n / categories
    return sum((counts.get(k, 0) - expected) ** 2 / expected for k in range(categories))


def test_characters_and_digits_are_uniform(spark):
    n = 20000
    rows = spark.range(n).select(draws.draw_string(3, "s", F.col("id"), 8).alias("s"),
                                 draws.draw_digits(3, "d", F.col("id"), 4, 4).alias("d")).collect()
    alphabet = draws.ALPHANUMERIC
    for pos in range(8):
        counts = Counter(alphabet.index(r.s[pos]) for r in rows)
        # chi-square critical value for 61 degrees of freedom at the 0.001 level is about 100.9
        assert _chi_square(counts, 62, n) < 100.9
    for pos in range(4):
        counts = Counter(int(r.d[pos]) for r in rows)
        assert _chi_square(counts, 4, n) < 16.27


def test_decimal_range_and_mean(spark):
    n = 20000
    lo, hi = 111111111111111, 10**15
    vals = [r.v for r in spark.range(n).select(draws.draw_decimal(5, "v", F.col("id")).alias("v")).collect()]
    assert all(lo <= v < hi for v in vals)
    assert all(v.as_tuple().exponent == -6 for v in vals)
    mean = sum(float(v) for v in vals) / n
    sd = (hi - lo) / math.sqrt(12) / math.sqrt(n)
    assert abs(mean - (lo + hi) / 2) < 5 * sd
    buckets = Counter(min(9, int((float(v) - lo) / (hi - lo) * 10)) for v in vals)
    assert _chi_square(buckets, 10, n) < 27.88


def test_edge_cases(spark):
    key = F.col("id")
    row = spark.range(1).select(
        draws.draw_string(1, "e", key, 0).alias("empty"),
        draws.draw_timestamp(1, "one", key, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 0, 0, 1)).alias("one"),
        draws.draw_timestamp(1, "far", key, dt.datetime(2040, 1, 1), dt.datetime(2041, 1, 1)).alias("far"),
    ).first()
    assert row.empty == ""
    assert row.one == dt.datetime(2026, 1, 1)
    assert dt.datetime(2040, 1, 1) <= row.far < dt.datetime(2041, 1, 1)
    with pytest.raises(ValueError):
        draws.draw_string(1, "e", key, 3, "")
    with pytest.raises(ValueError):
        draws.draw_digits(1, "e", key, 3, 11)
    with pytest.raises(ValueError):
        draws.draw_decimal(1, "e", key, "5", "5")
    with pytest.raises(ValueError):
        draws.draw_timestamp(1, "e", key, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))


def test_generate_table_sizes(spark):
    specs = {"code": generate.StringSpec(4)}
    empty = generate.generate_table(spark, 0, specs, seed=1)
    assert empty.count() == 0 and empty.columns == ["row_id", "code"]
    with pytest.raises(ValueError):
        generate.generate_table(spark, -1, specs, seed=1)


def test_letters_and_caller_alphabets(spark):
    rows = spark.range(2000).select(
        draws.draw_string(8, "l", F.col("id"), 20, draws.LETTERS).alias("l"),
        draws.draw_string(8, "c", F.col("id"), 5, "xyz").alias("c"),
        draws.draw_string(8, "one", F.col("id"), 3, "q").alias("q"),
    ).collect()
    assert all(len(r.l) == 20 and r.l.isalpha() and r.l.isascii() for r in rows)
    assert all(set(r.c) <= set("xyz") and len(r.c) == 5 for r in rows)
    assert {r.q for r in rows} == {"qqq"}
    assert len({c for r in rows for c in r.l}) == 52
