"""Removes long passages that occur more than once anywhere in a corpus, byte for byte.

A window is a string of ``length`` bytes.  The job finds every window that
starts at two places or more, and removes all the bytes such windows cover.

1. Anchors.  In each window the ``CORE``-byte string whose first bytes hash lowest is
   an anchor.  The choice depends on the window's own bytes only, so equal windows have
   equal anchors at equal places.  Anchors found once are dropped.
2. Contexts.  All windows around an anchor lie in the bytes next to it, its context.
   Equal contexts are counted, not gathered: one copy of each goes on.
3. Index.  The contexts of one anchor are aligned, so their Burrows-Wheeler transform is
   built column by column from the right (the positional form).  Within a run of equal
   symbols neighbours stay neighbours and their match length grows by one; only at run ends is it
looked up in a range.  Streaming the columns yields each context's matching statistics, and a
   window is repeated where these reach ``length``.
4. Splits.  The contexts of a crowded anchor are cut in two: the windows that start in the first half
   of their places, and those in the second.  All windows of a half share more bytes than the
   anchor, which serve as a longer anchor, so that every group becomes small enough to index.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint
from synthgrid.llm.blocks import text_blocks

#: Distinct contexts that share an anchor in one index; larger groups get longer anchors.
CROWD = 8_000
#: Contexts that a task indexes at once, of as many anchors as fit.
TASK_ROWS = 20_000
_NOT_TEXT = 255  # no UTF-8 text holds this byte
_NEVER = -(1 << 30)


def _core(length: int) -> int:
    return max(8, length * 2 // 5)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return values if size == width else pick(values[: len(values) - (width - size)], values[width - size :])


def _anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Where the anchors of all windows start; windows do not cross documents."""
    if len(data) < length:
        return np.zeros(0, np.int64)
    places = length - _core(length) + 1
    grams = np.ndarray(len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    ranks = grams * np.uint64(0x9E3779B97F4A7C15)
    ranks ^= ranks >> np.uint64(32)
    ranks *= np.uint64(0xD6E8FEB86659FD93)
    ranks = (ranks >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    lowest = _sliding(ranks, places, np.minimum)[: len(data) - length + 1]
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        lowest[max(start, end - length + 1) : end] = 0
    padded = np.zeros(len(lowest) + 2 * (places - 1), np.uint32)
    padded[places - 1 : places - 1 + len(lowest)] = lowest
    chosen = _sliding(padded, places, np.maximum)
    return np.flatnonzero(chosen == ranks[: len(chosen)])


def _anchor_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    core, digest = _core(length), xxhash.xxh3_64_intdigest
    for batch in batches:
        rows, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for first, last, data, bounds in text_blocks(batch.column(2)):
            at = _anchors(data, bounds, length)
            doc = np.searchsorted(bounds, at, side="right") - 1
            low = np.maximum(bounds[doc], at - (length - core))
            high = np.minimum(bounds[doc + 1], at + length)
            raw = data.tobytes()
            cores = [digest(raw[a : a + core]) for a in at.tolist()]
            contexts = [digest(raw[a:b], c) for a, b, c in zip(low.tolist(), high.tolist(), (at - low).tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows[first:last][doc]),
                    pa.array(ids[first:last][doc]),
                    pa.array(at - bounds[doc]),
                    pa.array(np.array(cores, np.uint64).view(np.int64)),
                    pa.array(np.array(contexts, np.uint64).view(np.int64)),
                ],
                names=["row_key", "id_key", "at", "core", "context"],
            )


def _context_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes around each wanted anchor, padded where the document ends; copies of a row are read once."""
    core = _core(length)
    before, width = length - core, 2 * length - core
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        keys = list(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()))
        fresh = []
        for key in keys:
            fresh.append(key not in seen)
            seen.add(key)
        batch = batch.filter(pa.array(fresh, pa.bool_()))
        for first, last, data, bounds in text_blocks(batch.column(0)):
            wanted = batch.column(1).slice(first, last - first)
            doc = np.repeat(np.arange(last - first), pc.list_value_length(wanted).to_numpy())
            fields = wanted.flatten()
            at = fields.field("at").to_numpy() + bounds[doc]
            padded = np.full(len(data) + 2 * width, _NOT_TEXT, np.uint8)
            padded[width : width + len(data)] = data
            views = np.lib.stride_tricks.sliding_window_view(padded, width)
            for low in range(0, len(at), 4096):
                some = slice(low, low + 4096)
                rows = views[at[some] - before + width]
                place = (at[some] - before)[:, None] + np.arange(width)
                outside = (place < bounds[doc[some]][:, None]) | (place >= bounds[doc[some] + 1][:, None])
                rows = np.where(outside, np.uint8(_NOT_TEXT), rows)
                cuts = np.arange(len(rows) + 1, dtype=np.int32) * width
                yield pa.RecordBatch.from_arrays(
                    [
                        fields.field("core")[some], fields.field("context")[some], fields.field("copies")[some],
                        pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(cuts), pa.py_buffer(rows.tobytes())]),
                    ],
                    names=["core", "context", "copies", "bytes"],
                )


def repeated_starts(groups: np.ndarray, contexts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which each row has a window that another row of its group has there; else -1.

    ``groups`` is sorted.  Sweeps the positional Burrows-Wheeler transform from the last column to the first.
    """
    count, width = contexts.shape
    text = contexts != _NOT_TEXT
    head, tail = text.argmax(axis=1), width - text[:, ::-1].argmax(axis=1)
    columns = np.ascontiguousarray(contexts.T)
    opens = np.ones(count, dtype=bool)
    opens[1:] = groups[1:] != groups[:-1]
    slot = (np.cumsum(opens) - 1).astype(np.uint16 if opens.sum() < 1 << 16 else np.uint32)
    order = np.arange(count)
    common = np.where(opens, _NEVER, 0).astype(np.int32)
    first, last = np.full(count, -1), np.full(count, -1)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        by = np.argsort(symbols, kind="stable")
        by = by[np.argsort(slot[by], kind="stable")]
        symbols = symbols[by]
        run = (symbols[1:] == symbols[:-1]) & ~opens[1:]
        grown = np.zeros(count, np.int32)
        grown[1:][run] = common[by[1:][run]] + 1
        ends = np.flatnonzero(run & (by[1:] - by[:-1] > 1))
        if len(ends):
            ranges = np.stack([by[ends] + 1, by[ends + 1] + 1], axis=1).ravel()
            grown[ends + 1] = np.minimum.reduceat(np.append(common, 0), ranges)[::2] + 1
        grown[opens] = _NEVER
        common, order = grown, order[by]
        if column <= width - length:
            matched = common >= length
            matched[:-1] |= matched[1:].copy()
            rows = order[matched]
            rows = rows[(head[rows] <= column) & (column + length <= tail[rows])]
            first[rows] = column
            last[rows] = np.maximum(last[rows], column)
    return first, last


def _reach_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Indexes the contexts of whole anchors; the rows arrive sorted by ``part``."""

    def indexed(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        raw = b"".join(table.column("bytes").to_pylist())
        contexts = np.frombuffer(raw, np.uint8).reshape(table.num_rows, -1)
        first, last = repeated_starts(table.column("part").to_numpy(), contexts, length)
        full = table.column("copies").to_numpy() > 1
        first[full], last[full] = 0, contexts.shape[1] - length
        hit, low = first >= 0, table.column("low").to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array(x[hit]) for x in (table.column("core").to_numpy(), table.column("context").to_numpy(), low + first, low + last)],
            names=["core", "context", "first", "last"],
        )

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows >= TASK_ROWS:
            table = pa.Table.from_batches(held)
            parts = table.column("part").to_numpy()
            cut = int(np.searchsorted(parts, parts[-1]))
            if cut:
                yield indexed(table.slice(0, cut))
                held, rows = table.slice(cut).to_batches(), len(parts) - cut
    if rows:
        yield indexed(pa.Table.from_batches(held))


def _half_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each context cut to the windows starting in the first and in the second half of its places.

    ``part`` becomes a hash of the bytes that all windows of the half have in common.  Halves without a window are left out.
    """
    digest, pad = xxhash.xxh3_64_intdigest, bytes([_NOT_TEXT])
    signed = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = batch.column("bytes").to_pylist()
        parts = batch.column("part").to_numpy().view(np.uint64).tolist()
        places = len(whole[0]) - length
        half = places // 2
        for side, start in enumerate((0, places - half)):
            pieces = [raw[start : start + half + length] for raw in whole]
            rows = [i for i, piece in enumerate(pieces) if len(piece.strip(pad)) >= length]
            own = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("core"), own.column("context"), own.column("copies"),
                    signed([digest(pieces[i][half:length], parts[i] ^ side) for i in rows]),
                    signed([digest(pieces[i]) for i in rows]),
                    pc.add(own.column("low"), start), pa.array([pieces[i] for i in rows], pa.binary()),
                ],
                names=["core", "context", "copies", "part", "piece", "low", "bytes"],
            )


def _reach(contexts: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """``(core, context, first, last)``: from where to where windows of a context are repeated; a context may have several rows.

    Groups of more than ``CROWD`` contexts are halved until none is left.  Contexts that are equal within a half
    are repeated there, and one of them goes on for the others to meet.  At the latest a half holds a single
    window, and then all its contexts are equal.
    """
    index = lambda rows: (
        rows.select("part", "core", "context", "copies", "low", "bytes")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(lambda batches: _reach_batches(batches, length), "core bigint, context bigint, first bigint, last bigint")
    )
    crowds = lambda rows: reliable_checkpoint(rows.groupBy("part").count().where(F.col("count") > CROWD).select("part"))
    parts = contexts.withColumns({"part": F.col("core"), "low": F.lit(0).cast("long")})
    crowded = crowds(kinds.select(F.col("core").alias("part")))
    reaches = []
    while not crowded.isEmpty():
        parts = reliable_checkpoint(parts)
        reaches.append(index(parts.join(crowded, "part", "left_anti")))
        halves = reliable_checkpoint(
            parts.join(crowded, "part", "left_semi").mapInArrow(
                lambda batches: _half_batches(batches, length),
                "core bigint, context bigint, copies bigint, part bigint, piece bigint, low bigint, bytes binary",
            )
        )
        pieces = reliable_checkpoint(
            halves.groupBy("part", "piece")
            .agg(F.sum("copies").alias("copies"), F.min(F.struct("core", "context", "low", "bytes")).alias("one"))
            .select("part", "piece", "copies", "one.*")
        )
        reaches.append(
            halves.join(pieces.where("copies > 1").select("part", "piece"), ["part", "piece"])
            .select("core", "context", F.col("low").alias("first"), (F.col("low") + F.octet_length("bytes") - length).alias("last"))
        )
        parts, crowded = pieces, crowds(pieces)
    reaches.append(index(parts))
    return functools.reduce(DataFrame.union, reaches)


def _mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each document's removals."""
    for batch in batches:
        ids, spans = batch.column(0), batch.column(2)
        for first, last, data, bounds in text_blocks(batch.column(1)):
            own = spans.slice(first, last - first)
            doc = np.repeat(np.arange(last - first), pc.fill_null(pc.list_value_length(own), 0).to_numpy())
            fields = own.flatten()
            low = np.maximum(fields.field("low").to_numpy() + bounds[doc], bounds[doc])
            high = np.minimum(fields.field("high").to_numpy() + bounds[doc], bounds[doc + 1])
            steps = np.bincount(low, minlength=len(data) + 1) - np.bincount(high, minlength=len(data) + 1)
            gone = np.cumsum(steps)[: len(data)] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            inner = bounds[bounds < len(data)]
            opens[inner] = gone[inner]
            removed = np.concatenate([[0], np.cumsum(gone)])[bounds]
            runs = np.concatenate([[0], np.cumsum(opens)])[bounds]
            rest = data[~gone].tobytes()
            cuts = (bounds - removed).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(first, last - first), pa.array(np.diff(bounds)), pa.array(np.diff(removed)), pa.array(np.diff(runs)),
                    pa.array([rest[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept binary)`` per row of ``docs``.

    Removes each byte covered by a ``length``-byte string that starts anywhere else too, in the
    same document or another; strings may overlap.  ``n_spans`` counts the maximal removed
    runs.  A null text is empty.  Repeated rows are copies of each other and lose all such strings.
    ``kept`` is bytes, since a cut may fall inside a character.  An empty table gives no rows.
    """
    core = _core(length)
    docs = docs.select(
        F.xxhash64("doc_id", "text").alias("row_key"), F.xxhash64("doc_id").alias("id_key"),
        "doc_id", F.col("text").cast("string").alias("text"),
    )
    row = ["row_key", "id_key"]
    anchors = reliable_checkpoint(
        docs.select(*row, "text").mapInArrow(
            lambda batches: _anchor_batches(batches, length),
            "row_key bigint, id_key bigint, at bigint, core bigint, context bigint",
        )
    )
    repeated = reliable_checkpoint(
        anchors.groupBy("core")
        .agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
        .where("n > 1")
        .select("core", (F.col("low") < F.col("high")).alias("mixed"))
    )
    found = reliable_checkpoint(anchors.join(repeated, "core"))
    kinds = reliable_checkpoint(
        found.where("mixed")
        .groupBy("core", "context")
        .agg(F.count("*").alias("copies"), F.min(F.struct(*row, "at")).alias("place"))
    )
    wanted = kinds.groupBy("place.row_key", "place.id_key").agg(
        F.collect_list(F.struct(F.col("place.at").alias("at"), "core", "context", "copies")).alias("wanted")
    )
    contexts = (
        docs.join(wanted.hint("shuffle_hash"), row)
        .select("text", "wanted", *row)
        .mapInArrow(lambda batches: _context_batches(batches, length), "core bigint, context bigint, copies bigint, bytes binary")
    )
    reach = reliable_checkpoint(_reach(contexts, kinds, length))
    begin = F.col("at") - (length - core)
    spans = (
        found.where("not mixed")
        .select(*row, begin.alias("low"), (F.col("at") + length).alias("high"))
        .union(
            found.where("mixed")
            .join(reach, ["core", "context"])
            .select(*row, (begin + F.col("first")).alias("low"), (begin + F.col("last") + length).alias("high"))
        )
        .groupBy(*row)
        .agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    )
    return (
        docs.join(spans.hint("shuffle_hash"), row, "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_mark_batches, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )
