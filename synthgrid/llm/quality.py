"""A factorisation machine that scores how good a text is.

Features are hashed words with their share of the text, structure statistics in
steps, and optional metadata.  Every pair of features interacts through short
vectors; the sum over all pairs takes linear time, as half of the difference between the square
of the summed vectors and the sum of their squares.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synthgrid.llm.blocks import LOWER, span_hashes, text_blocks, word_spans

WORD_BITS = 14
STEPS = 16
FACTORS = 8
#: Labelled rows that a model is fitted on, chosen by hash; more change its held-out accuracy little.
TRAINING_ROWS = 8_000

_KINDS = {
    "upper": np.arange(65, 91),
    "digit": np.arange(48, 58),
    "symbol": np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8),
    "stop": np.frombuffer(b".,;:!?", np.uint8),
    "break": np.array([10]),
    "wide": np.arange(128, 256),
}
_STATISTICS = len(_KINDS) + 5
N_FEATURES = (1 << WORD_BITS) + _STATISTICS * STEPS


class Features(NamedTuple):
    """Feature ``index`` with ``value`` of document ``doc``, sorted by document."""

    doc: np.ndarray
    index: np.ndarray
    value: np.ndarray


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def text_features(data: np.ndarray, bounds: np.ndarray, metadata: np.ndarray) -> Features:
    """Features of a block of documents; ``metadata`` is a number each, NaN where unknown."""
    count = len(bounds) - 1
    size = np.maximum(np.diff(bounds), 1)
    low = LOWER[data]
    starts, ends, firsts = word_spans(low, bounds)
    words = np.diff(firsts)
    owner = np.repeat(np.arange(count), words)
    keys = owner << WORD_BITS | (span_hashes(low, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    keys, seen = np.unique(keys, return_counts=True)
    doc = keys >> WORD_BITS
    shares = []
    for members in _KINDS.values():
        table = np.zeros(256, np.uint8)
        table[members] = 1
        shares.append(np.diff(np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])[bounds]) / size)
    some = np.maximum(words, 1)
    top = np.zeros(count)
    np.maximum.at(top, doc, seen)
    shares += [np.bincount(doc, minlength=count) / some, top / some]
    steps = [np.minimum(np.sqrt(x) * STEPS, STEPS - 1) for x in shares]
    steps += [np.minimum(np.log2(size), STEPS - 1), np.minimum(size / some, STEPS - 1)]
    steps.append(np.where(np.isnan(metadata), 0, np.clip(np.log2(np.maximum(np.nan_to_num(metadata), 1)) + 1, 1, STEPS - 1)))
    table = np.stack(steps, axis=1).astype(np.int64) + (1 << WORD_BITS) + np.arange(_STATISTICS) * STEPS
    docs = np.concatenate([doc, np.repeat(np.arange(count), _STATISTICS)])
    order = np.argsort(docs, kind="stable")
    values = np.concatenate([np.sqrt(seen / some[doc]), np.full(table.size, 0.5)]).astype(np.float32)
    return Features(docs[order], np.concatenate([keys & ((1 << WORD_BITS) - 1), table.ravel()])[order], values[order])


def _sums(found: Features, machine: Machine) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Raw score and summed vectors of each document; every document has features."""
    starts = np.flatnonzero(np.diff(found.doc, prepend=-1))
    scaled = machine.vectors[found.index] * found.value[:, None]
    total = np.add.reduceat(scaled, starts, axis=0)
    squares = np.add.reduceat((scaled * scaled).sum(axis=1), starts)
    linear = np.add.reduceat(machine.weights[found.index] * found.value, starts)
    return machine.bias + linear + 0.5 * ((total * total).sum(axis=1) - squares), total, scaled


def scores(found: Features, machine: Machine) -> np.ndarray:
    """Probability of label 1 for each document."""
    return 1 / (1 + np.exp(-np.clip(_sums(found, machine)[0].astype(np.float64), -30, 30)))


def fit(found: Features, labels: np.ndarray, steps: int = 400, batch: int = 256, rate: float = 0.02) -> Machine:
    """Fits a machine by Adam on the logistic loss; always the same for the same rows."""
    random = np.random.default_rng(7)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    machine = Machine(
        float(np.log(share / (1 - share))), np.zeros(N_FEATURES, np.float32),
        random.normal(0, 0.02, (N_FEATURES, FACTORS)).astype(np.float32),
    )
    if len(set(labels.tolist())) < 2:
        return machine
    starts = np.searchsorted(found.doc, np.arange(len(labels) + 1))
    moments = [np.zeros_like(x) for x in (machine.weights, machine.weights, machine.vectors, machine.vectors)]
    epochs = -(-steps * batch // len(labels))
    for epoch in range(epochs):
        order = random.permutation(len(labels))
        pace = rate * (1 - epoch / epochs)
        for low in range(0, len(order), batch):
            rows = order[low : low + batch]
            sizes = starts[rows + 1] - starts[rows]
            doc = np.repeat(np.arange(len(rows)), sizes)
            at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[rows][doc]
            part = Features(doc, found.index[at], found.value[at])
            raw, total, scaled = _sums(part, machine)
            error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) / len(rows)).astype(np.float32)
            push = error[doc] * part.value
            index, place = np.unique(part.index, return_inverse=True)
            slopes = [np.bincount(place, push)] + [
                np.bincount(place, push * (total[doc, k] - scaled[:, k])) for k in range(FACTORS)
            ]
            for values, mean, square, slope in (
                (machine.weights, moments[0], moments[1], slopes[0]),
                (machine.vectors, moments[2], moments[3], np.stack(slopes[1:], axis=1)),
            ):
                slope = slope + 1e-5 * values[index]
                mean[index] = 0.9 * mean[index] + 0.1 * slope
                square[index] = 0.99 * square[index] + 0.01 * slope * slope
                values[index] -= pace * mean[index] / (np.sqrt(square[index]) + 1e-6)
    return machine


def _feature_column():
    @F.arrow_udf("struct<index:array<int>,value:array<float>>")
    def features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        numbers = metadata.to_numpy(zero_copy_only=False).astype(float)
        sizes, index, value = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
        for first, last, data, bounds in text_blocks(texts):
            found = text_features(data, bounds, numbers[first:last])
            sizes.append(np.bincount(found.doc, minlength=last - first))
            index.append(found.index)
            value.append(found.value)
        cuts = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(index).astype(np.int32))),
                pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(value).astype(np.float32))),
            ],
            ["index", "value"],
        )

    return features


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Machine:
    """Fits on at most ``rows`` labelled rows of ``docs(doc_id, text, n_chars)``, chosen by a hash of doc_id.

    ``labels(doc_id, label)`` are joined to the ids alone, and the chosen ones, at most ``rows``, are
    broadcast to the texts.  Each brings at most ``N_FEATURES`` numbers to the driver, however long its text.
    """
    chosen = (
        docs.select("doc_id")
        .join(labels.where("label is not null").select("doc_id", "label").dropDuplicates(["doc_id"]), "doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    sample = (
        docs.join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", _feature_column()(F.col("text").cast("string"), F.col("n_chars").cast("double")).alias("f"))
        .select("doc_id", "label", "f.index", "f.value")
        .toArrow()
        .sort_by("doc_id")
    )
    sizes = [len(x) for x in sample.column("index")]
    flat = lambda name: np.concatenate([x.flatten().to_numpy() for x in sample.column(name).chunks] or [np.zeros(0, int)])
    found = Features(np.repeat(np.arange(len(sizes)), sizes), flat("index"), flat("value"))
    return fit(found, sample.column("label").to_numpy().astype(np.float32))


def with_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; all other columns and rows stay.

    Reads ``text`` (null: empty) and, as metadata, ``n_chars`` (may be null).
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        numbers = metadata.to_numpy(zero_copy_only=False).astype(float)
        parts = [
            scores(text_features(data, bounds, numbers[first:last]), machine)
            for first, last, data, bounds in text_blocks(texts)
        ]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    return docs.withColumn(
        "score", score.asNondeterministic()(F.col("text").cast("string"), F.col("n_chars").cast("double"))
    )
