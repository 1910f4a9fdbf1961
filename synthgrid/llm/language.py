"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three letters) in order of
frequency over all training texts.  A document gets the language whose profile its
own list differs from least: the sum over its n-grams of how far each is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synthgrid.llm.blocks import text_blocks

PROFILE_GRAMS = 300
UNKNOWN = "und"
_BLOCK_BYTES = 1 << 19  # a block's n-grams take about a hundred times as much memory
_GRAM_BITS = np.uint64(40)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Profiles(NamedTuple):
    """``ranks[i, l]``: place of n-gram ``grams[i]`` in the profile of ``languages[l]``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@cache
def _folded() -> np.ndarray:
    """Each code point's lower-case letter, or a space for what is no letter."""
    table = np.full(0x110000, 32, dtype=np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def _gram_keys(data: np.ndarray, bounds: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys ``owner << 40 | n-gram hash`` of a block, each once, and their counts."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    ahead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    doc = np.repeat(np.arange(len(owner)), np.diff(ahead[bounds]))
    letters = _folded()[points]
    space = letters == 32
    keys, code, clean = [], np.zeros(len(letters), np.uint64), np.ones(len(letters), bool)
    for size in (1, 2, 3):
        count = len(letters) - size + 1
        if count <= 0:
            break
        code = code[:count] * np.uint64(0x100000001B3) + letters[size - 1 :]
        if size > 1:
            clean = clean[:count] & ~(space[size - 2 : -1] & space[size - 1 :]) & (doc[:count] == doc[size - 1 :])
        use = clean if size > 1 else ~space
        marks = ((code[use] + np.uint64(size)) * _MIX) >> (np.uint64(64) - _GRAM_BITS)
        keys.append(owner[doc[:count][use]].astype(np.uint64) << _GRAM_BITS | marks)
    return np.unique(np.concatenate(keys), return_counts=True) if keys else (np.zeros(0, np.uint64), np.zeros(0, int))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language over a whole partition."""
    names: dict[str, int] = {}
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        spoken = np.array([names.setdefault(x, len(names)) for x in batch.column(0).to_pylist()], np.int64)
        for first, last, data, bounds in text_blocks(batch.column(1), _BLOCK_BYTES):
            more, seen = _gram_keys(data, bounds, spoken[first:last])
            keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, seen]), len(keys)).astype(np.int64)
    labels = pa.array(list(names), pa.string())
    yield pa.RecordBatch.from_arrays(
        [
            labels.take(pa.array((keys >> _GRAM_BITS).astype(np.int64))),
            pa.array((keys & np.uint64((1 << 40) - 1)).astype(np.int64)),
            pa.array(counts),
        ],
        names=["lang", "gram", "n"],
    )


def learn_profiles(docs: DataFrame) -> Profiles:
    """Profiles of every non-null ``lang`` from all texts of ``docs``.

    The driver receives ``PROFILE_GRAMS`` rows a language.
    """
    grams = (
        docs.where("lang is not null")
        .select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_count_batches, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = grams.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_GRAMS).toPandas()
    languages = sorted(set(rows["lang"]))
    known = np.unique(rows["gram"].to_numpy().astype(np.uint64))
    ranks = np.full((len(known) + 1, len(languages)), PROFILE_GRAMS, np.int32)
    ranks[np.searchsorted(known, rows["gram"].to_numpy().astype(np.uint64)), np.searchsorted(languages, list(rows["lang"]))] = (
        rows["rank"].to_numpy() - 1
    )
    return Profiles(languages, known, ranks)


def _distances(data: np.ndarray, bounds: np.ndarray, profiles: Profiles) -> np.ndarray:
    """Mean out-of-place distance (0 to 1) of each document to each language; NaN without letters."""
    count = len(bounds) - 1
    keys, seen = _gram_keys(data, bounds, np.arange(count))
    doc = (keys >> _GRAM_BITS).astype(np.int64)
    order = np.argsort((doc << 32) - seen, kind="stable")
    starts = np.searchsorted(doc, np.arange(count + 1))
    rank = np.arange(len(keys)) - starts[doc]
    top = rank < PROFILE_GRAMS
    order, rank, doc = order[top], rank[top], doc[top]
    grams = keys[order] & np.uint64((1 << 40) - 1)
    place = np.searchsorted(profiles.grams, grams)
    place[place < len(profiles.grams)] = np.where(
        profiles.grams[place[place < len(profiles.grams)]] == grams[place < len(profiles.grams)],
        place[place < len(profiles.grams)],
        len(profiles.grams),
    )
    there = profiles.ranks[place]
    off = np.where(there == PROFILE_GRAMS, PROFILE_GRAMS, np.abs(there - rank[:, None]))
    sizes = np.bincount(doc, minlength=count)
    sums = np.stack([np.bincount(doc, off[:, i], count) for i in range(off.shape[1])], axis=1)
    with np.errstate(invalid="ignore"):
        return sums / (sizes * PROFILE_GRAMS)[:, None]


def predict(profiles: Profiles) -> "callable":
    """A column function: text to ``struct<lang_pred, score>``.

    The score is 1 minus the mean distance to the chosen profile.  A text that is null or
    has no letter gets ``und`` and 0; so does every text if no language was learned.  Ties go to the first language by name.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def language(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, _, data, bounds in text_blocks(texts, _BLOCK_BYTES):
            if not profiles.languages:
                names += [UNKNOWN] * (len(bounds) - 1)
                scores.append(np.zeros(len(bounds) - 1))
                continue
            far = np.nan_to_num(_distances(data, bounds, profiles), nan=2.0)
            best = far.argmin(axis=1)
            low = far.min(axis=1)
            names += [profiles.languages[i] if d < 2 else UNKNOWN for i, d in zip(best, low)]
            scores.append(np.where(low < 2, 1 - low, 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["lang_pred", "score"]
        )

    return language.asNondeterministic()


def with_language(docs: DataFrame, training: DataFrame, into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` (``lang_pred``, ``score``) learned from ``training``.

    All columns and rows stay; only ``text`` is read.  An earlier column of that name is replaced.
    """
    return docs.withColumn(into, predict(learn_profiles(training))(F.col("text").cast("string")))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
