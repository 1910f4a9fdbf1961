"""Gap-free row numbering without a single-partition window.

``Window.orderBy(...)`` with no partitioning moves every row into one task.
Instead, rows are range-partitioned on the requested order and sorted within
each partition; in the same job each row records its partition and its
position inside the partition (``monotonically_increasing_id`` holds the
partition id in its upper 31 bits and the position in the lower 33), and the
rows are written as a Parquet table in the shared checkpoint folder.  The
sampled range bounds are thus used exactly once, and every later read sees
the same partitions and positions even after an executor loss.  A tiny
per-partition count (one number per partition) gives each partition its
offset; a row's index is its partition offset plus its position.  After the
range shuffle no further exchange is needed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from synthgrid.config import reliable_checkpoint

_POSITION_BITS = 33


def _order_columns(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _num_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sorted_checkpoint(df: DataFrame, order_by: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df``, tag each row with ``(_part, _pos)`` and materialise it."""
    order = _order_columns(order_by)
    ranged = df.repartitionByRange(_num_partitions(df, partitions), *order).sortWithinPartitions(*order)
    raw_id = F.monotonically_increasing_id()
    tagged = ranged.select(
        F.shiftright(raw_id, _POSITION_BITS).alias("_part"),
        raw_id.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
        *[F.col(f"`{c}`") for c in df.columns],
    )
    return reliable_checkpoint(tagged)


def index_sorted(tagged: DataFrame, name: str = "ix") -> tuple[DataFrame, int]:
    """Number the rows of a frame made by :func:`sorted_checkpoint` 0..N-1.

    Returns the frame with ``name`` as its first column and the row count N.
    """
    columns = [c for c in tagged.columns if c not in ("_part", "_pos")]
    # One small row per non-empty partition reaches the driver and goes back as a join table.
    counts = sorted(tuple(r) for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, rows in counts:
        offsets.append((part, running))
        running += rows
    table = F.broadcast(tagged.sparkSession.createDataFrame(offsets, "_part long, _offset long"))
    indexed = tagged.join(table, "_part").select(
        (F.col("_offset") + F.col("_pos")).alias(name), *[F.col(f"`{c}`") for c in columns])
    return indexed, running


def row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "ix",
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Prepend a gap-free, 0-based ``bigint`` index following a total order.

    ``order_by`` must be a total order up to identical rows; ties between rows
    that differ would make the numbering depend on the data layout.
    """
    indexed, _ = index_sorted(sorted_checkpoint(df, order_by, partitions), name)
    return indexed


def row_index_with_count(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "ix",
    *,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """:func:`row_index` that also returns the number of rows."""
    return index_sorted(sorted_checkpoint(df, order_by, partitions), name)


def surrogate_key(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "key",
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n in the given order (a parallel ``row_number``)."""
    indexed = row_index(df, order_by, name, partitions=partitions)
    return indexed.withColumn(name, F.col(name) + 1)


def value_pool(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    *,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Project ``value`` into a pool ``(ix, value)`` addressed by dense position.

    Repeats are kept, so a value held by two rows is twice as likely when a
    position is drawn uniformly.  Returns the pool and its size.
    """
    columns = list(dict.fromkeys([value, *order_by]))
    pool, size = row_index_with_count(df.select(*columns), order_by, "ix", partitions=partitions)
    return pool.select("ix", F.col(value).alias("value")), size


def surrogate_key_by_prefix(df: DataFrame, key: str, name: str = "key", *, prefix: int = 2,
                            first: int | None = None) -> DataFrame:
    """Number rows 1..n in binary order of a unique, evenly spread text ``key``.

    For keys such as generated identifiers, the first ``prefix`` characters
    are a deterministic bucket that follows the order: a small count per
    bucket gives each bucket its offset, and ``row_number`` runs within each
    bucket only.  Nothing is sampled or materialised, so a recomputed stage
    gives the same numbers.  Keys must be unique and not concentrated on a few
    prefixes: each bucket is numbered by one task, so at most 3,844 tasks work on
    keys of letters and digits.  With ``first``, only the rows numbered 1 to
    ``first`` are kept, and only the buckets that hold them are numbered.
    """
    bucket = F.substring(F.col(key), 1, prefix)
    counts = [(r["_b"], r["n"]) for r in df.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("n")).collect()]
    # Buckets sort in binary (UTF-8 byte) order, as Spark compares strings.
    counts.sort(key=lambda item: (item[0] is None, (item[0] or "").encode("utf-8")))
    offsets, running = [], 0
    for b, n in counts:
        if first is None or running < first:
            offsets.append((b, running))
        running += n
    table = F.broadcast(df.sparkSession.createDataFrame(offsets, "_b string, _offset long"))
    within = Window.partitionBy("_b").orderBy(F.col(key))
    numbered = df.withColumn("_b", bucket).join(table, "_b").withColumn(
        name, F.col("_offset") + F.row_number().over(within))
    if first is not None:
        numbered = numbered.where(F.col(name) <= first)
    return numbered.select(name, *[F.col(f"`{c}`") for c in df.columns])
