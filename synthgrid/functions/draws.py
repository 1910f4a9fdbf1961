"""Keyed random draws as built-in column expressions.

Every random value in the library is a pure function of ``(seed, tag, key)``:
the three parts are joined with ``|``, hashed with MD5, and the first 15 hex
digits are read as a non-negative 60-bit integer.  The value therefore does not
depend on partitioning, task retries, executor loss or the session time zone,
and DuckDB can compute the same numbers for cross-checks.  The output is test
data: MD5 here is a mixing function, not a security primitive.

Keys must be non-null integers or strings without ``|`` (``concat_ws`` skips
nulls, which would make two keys collide).
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal
from pyspark.sql import Column
from pyspark.sql import functions as F

# Alphabets used by the generators, in the order that maps a draw to a character.
ALPHANUMERIC = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = "0123456789"

DRAW_BITS = 60
# Characters taken from one draw keep the modulo bias below 2**-20.
_CHARS_BITS = 40


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def keyed_draw(seed: int, tag: str, *key: Column | str | int) -> Column:
    """A uniform non-negative 60-bit ``bigint`` from seed, tag and key parts."""
    parts = [F.lit(str(int(seed))), F.lit(str(tag))]
    parts += [_as_col(k).cast("string") for k in key]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def int_div(a: Column, b: int) -> Column:
    """Integer division of a ``bigint`` column by a positive constant (SQL ``div``)."""
    return F.call_function("div", a, F.lit(b))


def chars_per_draw(alphabet_size: int) -> int:
    """Largest m with alphabet_size ** m <= 2 ** 40."""
    m = 1
    while alphabet_size ** (m + 1) <= 2**_CHARS_BITS:
        m += 1
    return m


def draw_string(seed: int, tag: str, key: Column, length: int, alphabet: str = ALPHANUMERIC) -> Column:
    """Fixed-length text, each character uniform over ``alphabet``.

    Character i uses draw ``(seed, tag, key, i div m)`` and takes digit
    ``i mod m`` of that draw written in base ``len(alphabet)``.
    """
    if length < 0:
        raise ValueError(f"length must be >= 0, got {length}")
    if not alphabet:
        raise ValueError("alphabet must not be empty")
    if length == 0:
        return F.lit("")
    size = len(alphabet)
    if size == 1:
        return F.lit(alphabet * length)
    m = chars_per_draw(size)
    draws = [keyed_draw(seed, tag, key, j) for j in range((length + m - 1) // m)]
    letters = F.lit(alphabet)
    chars = []
    for i in range(length):
        digit = F.pmod(int_div(draws[i // m], size ** (i % m)), F.lit(size))
        chars.append(F.substring(letters, digit + 1, F.lit(1)))
    return F.concat(*chars)


def draw_digits(seed: int, tag: str, key: Column, length: int, radix: int = 10) -> Column:
    """Fixed-length digit code over digits ``0..radix-1``, leading zeros kept."""
    if not 1 <= radix <= 10:
        raise ValueError(f"radix must be between 1 and 10, got {radix}")
    return draw_string(seed, tag, key, length, DIGITS[:radix])


def _millionths(value) -> int:
    d = Decimal(str(value))
    scaled = d * 1_000_000
    if scaled != scaled.to_integral_value():
        raise ValueError(f"{value} has more than six decimals")
    return int(scaled)


def draw_decimal(seed: int, tag: str, key: Column, lo="111111111111111", hi="1000000000000000") -> Column:
    """Uniform ``decimal(21,6)`` in ``[lo, hi)``, every millionth equally likely.

    A span of up to 10**21 millionths needs more than one 60-bit draw, so two
    draws form a 120-bit integer that is reduced modulo the span.
    """
    lo_m, hi_m = _millionths(lo), _millionths(hi)
    if lo_m >= hi_m:
        raise ValueError(f"lo must be below hi, got [{lo}, {hi})")
    if hi_m > 10**21 or lo_m < -(10**21):
        raise ValueError("bounds must fit decimal(21,6)")
    wide = "decimal(38,0)"
    high = keyed_draw(seed, tag, key).cast(wide)
    low = keyed_draw(seed, tag + ".low", key).cast(wide)
    combined = high * F.lit(str(2**DRAW_BITS)).cast(wide) + low
    offset = F.pmod(combined, F.lit(str(hi_m - lo_m)).cast(wide))
    millionths = (offset + F.lit(str(lo_m)).cast(wide)).cast(wide)
    return (millionths / F.lit(1_000_000)).cast("decimal(21,6)")


def ntz_literal(ts: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal that ignores the session time zone."""
    if isinstance(ts, str):
        ts = _dt.datetime.fromisoformat(ts)
    return F.expr(f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'")


def whole_seconds(start: _dt.datetime, end: _dt.datetime) -> int:
    span = (end - start) // _dt.timedelta(seconds=1)
    if span <= 0:
        raise ValueError(f"empty time window [{start}, {end})")
    return span


def draw_timestamp(seed: int, tag: str, key: Column, start, end) -> Column:
    """Uniform whole-second ``timestamp_ntz`` in the half-open window ``[start, end)``.

    Both bounds are fixed values (datetime, date or ISO text); the window must
    hold at least one whole second.  Use :func:`draw_timestamp_between` when
    the window differs per row.
    """
    start = _to_dt(start)
    end = _to_dt(end)
    span = whole_seconds(start, end)
    offset = F.pmod(keyed_draw(seed, tag, key), F.lit(span))
    return F.timestamp_add("SECOND", offset, ntz_literal(start))


def draw_timestamp_between(seed: int, tag: str, key: Column, start: Column, span_seconds: Column) -> Column:
    """Uniform whole-second time ``start + draw mod span_seconds`` for per-row windows."""
    offset = F.pmod(keyed_draw(seed, tag, key), span_seconds)
    return F.timestamp_add("SECOND", offset, start)


def draw_unit(seed: int, tag: str, *key: Column) -> Column:
    """A double uniform in ``[0, 1)``, from the top 53 bits of a draw."""
    return F.shiftright(keyed_draw(seed, tag, *key), DRAW_BITS - 53).cast("double") / float(2**53)


def _to_dt(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))
