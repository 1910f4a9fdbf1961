"""Document fingerprints that change with the edit distance of texts.

A pointer walks over a text's characters.  Whether it stays or goes on to the next one is drawn at each step from the step's
number and the character under it, by the same draws for all texts.  Two walks that an edit has parted soon meet
again, so texts a few edits apart show the same characters at most steps: edit distance becomes Hamming distance.

A fingerprint samples ``SLOTS`` steps of the walk.  Each slot keeps the last of its record steps that the walk
reaches; those are drawn so that every step of a walk of any length is equally likely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint
from synthgrid.llm.components import block_stars, connected_components

SLOTS = 128
BANDS, BAND_SLOTS = 24, 6
BUCKET_ROWS = 4096
LOOK = 4
STRIDE = 1024
ALONE = 64
_BLOCK_CHARS = 1 << 21
_NO_ID = -(1 << 63)


@cache
def _records() -> dict[int, np.ndarray]:
    """Slots that take a new sample at each step; the gaps grow with the step, as those of running minima do."""
    random = np.random.default_rng(11)
    taken: dict[int, list[int]] = {}
    for slot in range(SLOTS):
        step = 1
        while step < 1 << 40:
            taken.setdefault(step - 1, []).append(slot)
            step = int(step / (1 - random.random())) + 1
    return {step: np.array(slots) for step, slots in taken.items()}


def _odds(step: int, count: int) -> np.ndarray:
    """The factors that draw ``count`` steps."""
    mixed = (np.arange(step, step + count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)


def _walk_alone(chars: np.ndarray, grams: np.ndarray, at: int, end: int, step: int, mark: np.ndarray) -> None:
    """Ends the walk of one text; where few texts are left, this is faster than a step of all at once."""
    records = _records()
    while at < end:
        odds = _odds(step, STRIDE)
        ahead = chars[at : min(at + STRIDE, end)].tolist()
        ahead += [0] * (STRIDE - len(ahead))
        place, path = 0, []
        for odd in odds.tolist():
            path.append(place)
            place += ahead[place] * odd >> 63 & 1
        due = [i for i in range(STRIDE) if step + i in records and at + path[i] < end]
        seen = grams[[at + path[i] for i in due]] * odds[due] >> np.uint64(56) if due else ()
        for i, value in zip(due, seen):
            mark[records[step + i]] = value
        at += place
        step += STRIDE


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``SLOTS`` bytes for each text; an empty text has zeros.  All texts walk side by side."""
    sizes = np.array([len(text) for text in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    points = np.frombuffer(("\0" * LOOK).join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = (np.cumsum(sizes + LOOK) - LOOK)[order]
    at = ends - sizes[order]
    chars = (points + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    chars ^= chars >> np.uint64(32)
    grams = np.zeros(len(points), np.uint64)
    for ahead in range(LOOK):
        grams[: len(points) - ahead] = grams[: len(points) - ahead] * np.uint64(0x100000001B3) + chars[ahead:]
    marks = np.zeros((len(texts), SLOTS), np.uint8)
    records, lanes, step = _records(), np.flatnonzero(at < ends), 0
    at, ends = at[lanes], ends[lanes]
    while len(lanes) > ALONE:
        if step % STRIDE == 0:
            odds = _odds(step, STRIDE)
        odd = odds[step % STRIDE]
        slots = records.get(step)
        if slots is not None:
            live = at < ends
            seen = (grams[at[live]] * odd) >> np.uint64(56)
            marks[lanes[live][:, None], slots] = seen[:, None]
        at += ((chars[at] * odd) >> np.uint64(63)).astype(np.int64)
        np.minimum(at, ends, out=at)
        step += 1
        if step % 64 == 0:
            live = at < ends
            lanes, at, ends = lanes[live], at[live], ends[live]
    for lane, place, end in zip(lanes.tolist(), at.tolist(), ends.tolist()):
        _walk_alone(chars, grams, place, end, step, marks[lane])
    result = np.zeros_like(marks)
    result[order] = marks
    return result


def _in_order(docs: DataFrame) -> DataFrame:
    """``(part, tail, doc_id, text)``: parts of consecutive doc_ids, each followed by the next part's first document."""
    docs = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id"), F.lit(_NO_ID)).alias("_id"),
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("_id", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()[0] or []
    cuts = sorted(set(cuts))
    part = F.size(F.filter(F.lit(cuts).cast("array<bigint>") if cuts else F.array().cast("array<bigint>"), lambda cut: cut <= F.col("_id")))
    heads = [tuple(row) for row in docs.select("_id", part.alias("part")).groupBy("part").agg(F.min("_id")).orderBy("part").collect()]
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    own = F.struct(part.alias("part"), F.lit(0).alias("tail"))
    places = F.array(own)
    if before:
        table = F.map_from_arrays(F.lit(list(before)).cast("array<bigint>"), F.lit(list(before.values())).cast("array<int>"))
        earlier = F.try_element_at(table, F.col("_id"))
        places = F.when(earlier.isNull(), places).otherwise(F.array(own, F.struct(earlier.alias("part"), F.lit(1).alias("tail"))))
    return (
        docs.withColumn("place", F.explode(places))
        .select("place.part", "place.tail", "doc_id", "text", "_id")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "tail", "_id", "text")
        .select("part", "tail", "doc_id", "text")
    )


def _edited_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints each document, its edited text, and compares both it and the next document."""

    def compared(rows: list[tuple[int, int | None, str]]) -> pa.RecordBatch:
        texts = [text for _, _, text in rows]
        edited = []
        for text, following in zip(texts, texts[1:]):
            quarter = len(text) // 4
            edited.append(text[: len(text) - quarter] + following[:quarter])
        marks = fingerprints(texts + edited)
        own, after = marks[: len(texts)], marks[len(texts) :]
        near = lambda a, b: (a == b).mean(axis=1)
        keep = np.array([tail == 0 for tail, _, _ in rows[:-1]], bool)
        columns = [
            pa.array([doc for _, doc, _ in rows[:-1]], pa.int64()),
            pa.array([len(text) for text in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(text.encode("utf-8", "replace")).hexdigest() for text in edited], pa.string()),
            pa.array([row.tobytes().hex() for row in own[:-1]], pa.string()),
            pa.array([row.tobytes().hex() for row in after], pa.string()),
            pa.array(near(own[:-1], after)), pa.array(near(own[:-1], own[1:])),
        ]
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        return pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(keep))

    held: list[tuple[int, int | None, str]] = []
    chars = 0
    for batch in batches:
        for tail, doc, text in zip(*(batch.column(i) for i in (1, 2, 3))):
            held.append((tail.as_py(), doc.as_py(), text.as_py()))
            chars += len(held[-1][2])
            if chars >= _BLOCK_CHARS and len(held) > 1:
                yield compared(held)
                held, chars = held[-1:], len(held[-1][2])
    if len(held) > 1:
        yield compared(held)


def with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, for judging how well fingerprints follow edits.

    The edited text has its last quarter of characters replaced by the first as many (or all) of the
    next document's, by ascending doc_id; the last document is followed by the first.  A null text is empty, a
    null doc_id comes first, and rows of one doc_id follow each other by text.  ``near_edited`` and ``near_next``
    are the shares of equal slots with the edited text's and the next document's fingerprint.
    """
    return _in_order(docs).mapInArrow(
        _edited_batches,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def _links(rows: pa.Table, least: float) -> pa.Table:
    """Links within whole pairs of blocks, reduced to a star for each pair and group of linked fingerprints."""
    rows = rows.sort_by([("bucket", "ascending"), ("a", "ascending"), ("b", "ascending")]).combine_chunks()
    marks = np.frombuffer(bytes.fromhex("".join(rows.column("fingerprint").to_pylist())), np.uint8).reshape(-1, SLOTS)
    ids, side, bucket, a, b = (rows.column(name).to_numpy() for name in ("doc_id", "side", "bucket", "a", "b"))
    new = (np.diff(bucket) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)
    cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(ids)]
    found = [(ids[:0], ids[:0])]
    for low, high in zip(cuts, cuts[1:]):
        own = low + np.flatnonzero(side[low:high] == 0)
        other = own if a[low] == b[low] else low + np.flatnonzero(side[low:high] == 1)
        near = [(ids[:0], ids[:0])]
        for first in range(0, len(own), 64):
            some = own[first : first + 64]
            left, right = np.nonzero((marks[some][:, None] == marks[other][None]).sum(axis=2) >= least * SLOTS)
            near.append((ids[some[left]], ids[other[right]]))
        found.append(block_stars(*map(np.concatenate, zip(*near))))
    return pa.table(dict(zip("ab", map(np.concatenate, zip(*found)))))


def similar_groups(marks: DataFrame, least: float = 0.8) -> DataFrame:
    """``marks`` with ``group_id``, the smallest doc_id that a row's ``fingerprint`` is linked to, its own included.

    Equal fingerprints are one class.  Each band reads its own sample of slots; all classes that agree on a band are
    compared, and linked if ``least`` of all slots are equal.  A large bucket is cut into blocks, and each pair of blocks
    is compared within a task that returns at most one link per class.  Rows without a doc_id get the group of their
    fingerprint, or null if no row with an id shares it.
    """
    classes = reliable_checkpoint(marks.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    random = np.random.default_rng(13)
    byte = lambda slot: F.substring("fingerprint", 2 * int(slot) + 1, 2)
    bands = [
        F.xxhash64(F.lit(band), *[byte(slot) for slot in random.choice(SLOTS, BAND_SLOTS, replace=False)])
        for band in range(BANDS)
    ]
    keyed = classes.select("doc_id", F.explode(F.array(*bands)).alias("bucket"))
    buckets = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    placed = reliable_checkpoint(keyed.join(buckets, "bucket"))
    blocks = F.ceil(F.col("n") / BUCKET_ROWS)
    paired = (
        placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .select(
            "doc_id", "bucket", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"),
            (F.col("block") > F.col("with")).cast("int").alias("side"),
        )
    )
    # Small buckets share a task's call, as each call has a cost of its own.
    calls = max(1, -(-placed.count() // BUCKET_ROWS))
    links = (
        paired.join(classes, "doc_id")
        .groupBy(F.pmod(F.xxhash64("bucket", "a", "b"), F.lit(calls)))
        .applyInArrow(lambda rows: _links(rows, least), "a bigint, b bigint")
    )
    groups = connected_components(links)
    labels = classes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("group_id")
    )
    others = [name for name in marks.columns if name != "group_id"]
    return marks.select(others).join(labels, "fingerprint", "left").select(*others, "group_id")
