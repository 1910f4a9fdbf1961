"""The keyed draws of :mod:`synthgrid.functions.draws` written as DuckDB SQL text.

Used by the expected-result SQL that tests run next to the Spark jobs: the same
``(seed, tag, key)`` gives the same value in both engines.
"""

from __future__ import annotations

import datetime as _dt

from synthgrid.functions.draws import ALPHANUMERIC, DIGITS, DRAW_BITS, _millionths, chars_per_draw


def draw(seed: int, tag: str, *key_sql: str) -> str:
    parts = ", ".join([f"'{int(seed)}'", f"'{tag}'", *[f"CAST({k} AS VARCHAR)" for k in key_sql]])
    return f"('0x' || substr(md5(concat_ws('|', {parts})), 1, 15))::BIGINT"


def string(seed: int, tag: str, key_sql: str, length: int, alphabet: str = ALPHANUMERIC) -> str:
    if length == 0:
        return "''"
    size = len(alphabet)
    m = chars_per_draw(size)
    pieces = []
    for i in range(length):
        d = draw(seed, tag, key_sql, str(i // m))
        pieces.append(f"substr('{alphabet}', CAST(({d} // {size ** (i % m)}) % {size} AS INTEGER) + 1, 1)")
    return "(" + " || ".join(pieces) + ")"


def digits(seed: int, tag: str, key_sql: str, length: int, radix: int) -> str:
    return string(seed, tag, key_sql, length, DIGITS[:radix])


def decimal(seed: int, tag: str, key_sql: str, lo="111111111111111", hi="1000000000000000") -> str:
    lo_m, hi_m = _millionths(lo), _millionths(hi)
    high = draw(seed, tag, key_sql)
    low = draw(seed, tag + ".low", key_sql)
    m = f"(({high})::HUGEINT * {2 ** DRAW_BITS} + ({low})) % {hi_m - lo_m} + {lo_m}"
    return f"(CAST(({m}) // 1000000 AS VARCHAR) || '.' || lpad(CAST(({m}) % 1000000 AS VARCHAR), 6, '0'))::DECIMAL(21,6)"


def timestamp(seed: int, tag: str, key_sql: str, start: _dt.datetime, end: _dt.datetime) -> str:
    span = (end - start) // _dt.timedelta(seconds=1)
    return (f"(TIMESTAMP '{start.isoformat(sep=' ')}' + "
            f"to_seconds(({draw(seed, tag, key_sql)}) % {span}))")
