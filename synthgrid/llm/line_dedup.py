"""Removes lines that many documents repeat, with levelled sorted runs of line hashes.

Documents are taken in in batches, largest doc_id first.  Each batch's line
hashes are merge-joined against the runs written so far: a hash found in no run
belongs to a document of this batch (the largest that holds it), a known
one only adds to its count.  The batch then becomes a sorted run of its own, and as soon as a
level holds ``FANOUT`` runs they are compacted into one run of the next level.

Everything runs as built-in DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint

BATCHES = 4
FANOUT = 3
_EDGE = " \t\n\x0b\x0c\r"
_NO_ID = -(1 << 63)


def line_key(line: Column) -> Column:
    """What makes two lines equal: no ASCII white space at the ends, A-Z in lower case."""
    line = F.btrim(line, F.lit(_EDGE))
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )


def _hashes(key: Column) -> list[Column]:
    """128 bits, so that different lines do not meet even among 10**12."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2")]


class LineRuns:
    """Sorted runs ``(h1, h2, docs, owner)`` of line hashes in levels; newer runs stand on lower levels."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    @staticmethod
    def _write(rows: DataFrame) -> DataFrame:
        return reliable_checkpoint(rows.repartition("h1", "h2").sortWithinPartitions("h1", "h2"))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.union(run)
        # Only the run that brought a hash first names its owner; the others hold null.
        return rows.groupBy("h1", "h2").agg(F.sum("docs").alias("docs"), F.min("owner").alias("owner"))

    def add(self, batch: DataFrame) -> None:
        """Take in ``(h1, h2, docs, owner)`` of one batch: hashes of earlier runs lose their owner here."""
        known = [run for level in self.levels for run in level]
        if known:
            seen = self._merged(known).select("h1", "h2", F.lit(True).alias("seen"))
            batch = batch.join(seen.hint("merge"), ["h1", "h2"], "left").select(
                "h1", "h2", "docs", F.when(F.col("seen").isNull(), F.col("owner")).alias("owner")
            )
        self.levels[0].append(self._write(batch))
        for depth, level in enumerate(self.levels):
            if len(level) >= FANOUT:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._write(self._merged(level)))
                level.clear()

    def merged(self) -> DataFrame:
        """Each hash once, with the number of documents holding it and its owner."""
        return self._merged([run for level in self.levels for run in level])


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``(doc_id, drop array<struct<h1, h2>>)``: hashes of the lines that a document loses."""
    keys = F.filter(
        F.transform(F.split("text", "\n"), line_key), lambda key: F.char_length(key) >= min_chars
    )
    lines = reliable_checkpoint(
        docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.explode(F.array_distinct(keys)).alias("key"))
        .select("doc_id", *_hashes(F.col("key")))
    )
    cuts = lines.agg(F.percentile_approx("doc_id", [i / BATCHES for i in range(1, BATCHES)], 1000)).first()[0] or []
    runs = LineRuns()
    for low, high in zip([*reversed(sorted(set(cuts))), None], [None, *reversed(sorted(set(cuts)))]):
        part = lines if low is None else lines.where(F.col("doc_id") >= low)
        part = part if high is None else part.where(F.col("doc_id") < high)
        runs.add(part.groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("doc_id").alias("owner")))
    # Written first, so that the join can broadcast it or split the lines of a hot key.
    frequent = reliable_checkpoint(runs.merged().where(F.col("docs") >= min_docs))
    return (
        lines.join(frequent, ["h1", "h2"])
        .where("doc_id <> owner")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("h1", "h2")).alias("drop"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` or more documents share; all columns stay.

    Only lines whose key has ``min_chars`` code points or more count.  The
    document with the largest doc_id keeps its copies; all others lose theirs.  Adds
    ``n_lines`` (before) and ``n_dropped``.  A null text is one empty line and
    becomes an empty text.  Rows of one doc_id, or with a null doc_id (taken as the smallest), count as
    documents of their own and are treated alike.  An empty table gives no rows.
    """
    drops = repeated_lines(docs, min_chars, min_docs).select(F.col("doc_id").alias("_owner"), "drop")
    joined = docs.join(
        drops.hint("shuffle_hash"), F.coalesce(docs["doc_id"], F.lit(_NO_ID)) == drops["_owner"], "left"
    )
    lines = F.split(F.coalesce(docs["text"], F.lit("")), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(drops["drop"], F.struct(*_hashes(line_key(line)))))
    kept = F.when(drops["drop"].isNull(), F.coalesce(docs["text"], F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *[docs[name] for name in docs.columns if name not in ("text", "n_lines", "n_dropped")],
        kept.alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.when(drops["drop"].isNull(), F.lit(0)).otherwise(
            F.size(F.filter(lines, lambda line: F.array_contains(drops["drop"], F.struct(*_hashes(line_key(line))))))
        ).cast("long").alias("n_dropped"),
    )
