"""Scores documents by masked pseudo-likelihood under a bidirectional window network.

Every token is predicted from the tokens on both sides of it, in two steps.  The network gives the probability of the
token's class from two neighbours on each side.  Counts of all words beside all kinds of neighbours give that of the
token within its class.  A document's score is the sum of the logarithms over its tokens.

Neighbours enter as classes, so the corpus holds a bounded number of different windows.  The cluster counts them over
all documents, and the driver trains on those counts.  The vocabulary grows with the corpus: it is a table, of which
tasks hold the most frequent words and Spark joins the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint
from synthgrid.llm.blocks import LOWER, span_hashes, text_blocks, word_spans
from synthgrid.llm.names import spare_name

HASH_BITS = 15
#: Classes: 0 is the text's edge, then one for each of the most frequent tokens, then one for each shape.
FREQUENT, SHAPES = 23, 8
CLASSES = 1 + FREQUENT + SHAPES
#: The outer neighbours enter by coarser classes.
COARSE = np.array([0, 1, 2, 3] + [4] * (FREQUENT - 3) + [5, 5, 6, 6, 5, 7, 7, 7])
CONTEXTS = 8 * CLASSES * CLASSES * 8
HIDDEN = 16
#: Neighbours on both sides, by coarser classes; a cell is a class beside such neighbours.
SIDES = 64
#: The words that every task holds, at most; they make up most of any text.
KNOWN = 1 << 15
_FLUSH_TOKENS = 1 << 20
_INNER = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)


class Model(NamedTuple):
    """What scoring needs; a word's key holds its hash and, in the last 5 bits, its class.

    ``classes``: class by token number; ``table``: log-probability of each class in each context; ``known``: sorted keys
    of the most frequent words; ``inside``: log-probabilities of these within their class, by neighbours; ``seen`` and
    ``spread``: by cell, what each occurrence there and each occurrence anywhere adds to a word's probability; ``others``:
    ``(word, n, beside)`` of all other words, with their number beside each kind of neighbours.
    """

    classes: np.ndarray
    table: np.ndarray
    known: np.ndarray
    inside: np.ndarray
    seen: np.ndarray
    spread: np.ndarray
    others: DataFrame


def token_numbers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of a block a number (its shape and part of its hash) and its hash; each document's first word."""
    low = LOWER[data]
    starts, ends, firsts = word_spans(low, bounds)
    table = np.zeros(256, np.uint8)
    table[128:] = 1
    wide = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
    table[:] = 0
    table[_INNER] = 1
    odd = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
    band = np.searchsorted([4, 8], ends - starts, side="right")
    band[odd[ends] - odd[starts] > 1] = 3
    shape = band + 4 * (wide[ends] > wide[starts])
    hashes = span_hashes(low, starts, ends)
    return shape << HASH_BITS | (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64), hashes.view(np.int64), firsts


def _windows(classes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each token's context number from the classes of its two neighbours on each side."""
    doc = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    place = np.arange(len(classes)) + 2 * doc + 2
    padded = np.zeros(len(classes) + 2 * len(firsts) + 2, np.int64)
    padded[place] = classes
    outer = COARSE[padded]
    return ((outer[place - 2] * CLASSES + padded[place - 1]) * CLASSES + padded[place + 1]) * 8 + outer[place + 2]


def _pair_keys(classes: np.ndarray, hashes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Each token's word key, followed by 6 bits for its neighbours; the last 11 bits are its cell."""
    left, right = COARSE[windows // (8 * CLASSES) % CLASSES], COARSE[windows // 8 % CLASSES]
    return hashes & -CLASSES * SIDES | classes * SIDES | left * 8 | right


def _counted(docs: DataFrame, size: int, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each key below ``size`` occurs over all documents; tasks send sums, not tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column(0)):
                numbers, _, firsts = token_numbers(data, bounds)
                some, seen = np.unique(keys(numbers, firsts), return_counts=True)
                sums[some] += seen
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], names=["key", "n"])

    rows = (
        docs.select(F.col("text").cast("string").alias("text"))
        .mapInArrow(count, "key bigint, n bigint")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    sums = np.zeros(size, np.int64)
    sums[rows.column("key").to_numpy()] = rows.column("n").to_numpy()
    return sums


def _softmax_logs(raw: np.ndarray) -> np.ndarray:
    raw = raw - raw.max(axis=1, keepdims=True)
    return raw - np.log(np.exp(raw).sum(axis=1, keepdims=True))


def _inputs() -> list[np.ndarray]:
    numbers = np.arange(CONTEXTS)
    return [numbers // (8 * CLASSES * CLASSES), numbers // (8 * CLASSES) % CLASSES, numbers // 8 % CLASSES, numbers % 8]


def train(windows: np.ndarray, steps: int = 150, rate: float = 0.05) -> np.ndarray:
    """Trains the window network on ``windows[context, class]`` counts by Adam; returns all its log-probabilities.

    Embeddings of the four neighbours are summed into a hidden layer, followed by a softmax over classes.
    """
    random = np.random.default_rng(7)
    seen = np.flatnonzero(windows.sum(axis=1))
    counts = windows[seen].astype(np.float32)
    counts /= max(counts.sum(), 1)
    weight = counts.sum(axis=1, keepdims=True)
    inputs = _inputs()
    own = [x[seen] for x in inputs]
    shapes = [(8, HIDDEN), (CLASSES, HIDDEN), (CLASSES, HIDDEN), (8, HIDDEN), (HIDDEN, CLASSES), (1, CLASSES)]
    values = [random.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    values[5][:] = np.log(counts.sum(axis=0) + 1e-6)
    means, squares = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values]
    hidden = lambda parts: np.tanh(sum(table[x] for table, x in zip(values, parts)))
    for step in range(1, steps + 1 if len(seen) else 1):
        inner = hidden(own)
        error = np.exp(_softmax_logs(inner @ values[4] + values[5])) * weight - counts
        back = (error @ values[4].T) * (1 - inner * inner)
        slopes = [
            np.stack([np.bincount(x, back[:, k], len(table)) for k in range(HIDDEN)], axis=1)
            for table, x in zip(values, own)
        ]
        slopes += [inner.T @ error, error.sum(axis=0, keepdims=True)]
        for value, mean, square, slope in zip(values, means, squares, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return _softmax_logs(hidden(inputs) @ values[4] + values[5]).astype(np.float32)


def _vocabulary(docs: DataFrame, classes: np.ndarray) -> DataFrame:
    """``(word, n, beside map<neighbours, n>)`` of every word of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.int64)], 0

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(np.concatenate(held), return_counts=True))), ["key", "n"])

        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column(0)):
                numbers, hashes, firsts = token_numbers(data, bounds)
                own = classes[numbers]
                held.append(_pair_keys(own, hashes, _windows(own, firsts)))
                size += len(own)
                if size >= _FLUSH_TOKENS:
                    yield counted()
                    held, size = held[:1], 0
        yield counted()

    pairs = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "key bigint, n bigint")
    beside = F.struct(F.col("key").bitwiseAND(F.lit(SIDES - 1)).cast("int").alias("sides"), "n")
    return reliable_checkpoint(
        pairs.groupBy("key").agg(F.sum("n").alias("n"))
        .groupBy(F.shiftright("key", 6).alias("word"))
        .agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(beside)).alias("beside"))  # at most SIDES entries
    )


def _cells(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """``seen`` and ``spread`` of the model.

    The more different words a cell has had for its tokens, the more of its probability goes to words by their number
    anywhere (Witten-Bell smoothing).  Each class keeps the share of one occurrence for a word never seen.
    """
    own = F.col("word").bitwiseAND(F.lit(CLASSES - 1)).cast("int").alias("class")
    tokens, kinds = np.zeros((CLASSES, SIDES)), np.zeros((CLASSES, SIDES))
    for row in words.select(own, F.explode("beside").alias("sides", "n")).groupBy("class", "sides").agg(F.sum("n"), F.count("*")).collect():
        tokens[row[0], row[1]], kinds[row[0], row[1]] = row[2:]
    sizes = np.ones((CLASSES, 1))
    for row in words.groupBy(own).agg(F.sum(F.col("n") + 1)).collect():
        sizes[row[0]] += row[1]
    seen = 1 / (tokens + kinds + 1)
    return seen, (kinds + 1) * seen / sizes


def learn(docs: DataFrame) -> Model:
    """Counts tokens, windows and words beside their neighbours over all of ``docs``, and trains on them.

    The driver receives at most one number for each token number (2**18), for each window with its middle class
    (2**21), and for each of ``KNOWN`` words beside each kind of neighbours (2**21).
    """
    counts = _counted(docs, SHAPES << HASH_BITS, lambda numbers, _: numbers)
    classes = 1 + FREQUENT + (np.arange(len(counts)) >> HASH_BITS)
    often = np.argsort(-counts, kind="stable")[:FREQUENT]
    classes[often] = 1 + np.arange(FREQUENT)
    windows = _counted(
        docs, CONTEXTS * CLASSES, lambda numbers, firsts: _windows(classes[numbers], firsts) * CLASSES + classes[numbers]
    )
    words = _vocabulary(docs, classes)
    seen, spread = _cells(words)
    # The least number that no more than KNOWN words reach.
    most = words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(KNOWN + 1).collect()
    least = 1 + max((row.n for row, total in zip(most, np.cumsum([row.words for row in most])) if total > KNOWN), default=0)
    rows = words.where(F.col("n") >= least).select("word", "n", F.explode("beside").alias("sides", "here")).toArrow()
    word, n, sides, here = (rows.column(name).to_numpy() for name in ("word", "n", "sides", "here"))
    known, first, place = np.unique(word, return_index=True, return_inverse=True)
    inside = (n[first, None] + 1) * spread[known & CLASSES - 1]
    inside[place, sides] += here * seen[word & CLASSES - 1, sides]
    return Model(classes, train(windows.reshape(CONTEXTS, CLASSES)), known, np.log(inside).astype(np.float32), seen, spread,
                 words.where(F.col("n") < least))


def _partly_scored(model: Model) -> Callable:
    """A function of texts: their number of tokens, the sum without the words that tasks do not hold, and those words' keys."""
    classes, table, known, inside = model.classes, model.table, model.known, model.inside

    @F.arrow_udf("struct<n_tokens:bigint,part:double,others:array<bigint>>")
    def scored(texts: pa.Array) -> pa.Array:
        sizes, sums, counts, others = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        for _, _, data, bounds in text_blocks(texts):
            numbers, hashes, firsts = token_numbers(data, bounds)
            own = classes[numbers]
            windows = _windows(own, firsts)
            keys = _pair_keys(own, hashes, windows)
            logs = table[windows, own].astype(np.float64)
            place = np.searchsorted(known, keys >> 6)
            held = np.append(known, 0)[place] == keys >> 6
            held &= place < len(known)
            logs[held] += inside[place[held], keys[held] & SIDES - 1]
            doc = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
            sizes.append(np.diff(firsts))
            sums.append(np.bincount(doc, logs, len(bounds) - 1))
            counts.append(np.bincount(doc[~held], minlength=len(bounds) - 1))
            others.append(keys[~held])
        lists = pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32), np.concatenate(others))
        return pa.StructArray.from_arrays([np.concatenate(sizes), np.concatenate(sums), lists], ["n_tokens", "part", "others"])

    return scored


def with_likelihood(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``likelihood``: ``n_tokens``, ``log_likelihood`` (the sum), ``mean_log`` (by token).

    A text that is null or has no word has 0 tokens, a sum of 0 and a null mean.  All rows stay, and all other columns
    or those named in ``keep``.
    """
    keep = [name for name in (docs.columns if keep is None else keep) if name != "likelihood"]
    row, scored, other, rest = (spare_name(docs, name) for name in ("row", "scored", "other_row", "rest"))
    # Written with the row numbers, so that these stay the same if a task is run again.
    parts = reliable_checkpoint(docs.select(
        *keep, _partly_scored(model)(F.col("text").cast("string")).alias(scored), F.monotonically_increasing_id().alias(row)))
    cells = docs.sparkSession.createDataFrame(
        [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(model.seen.ravel(), model.spread.ravel()))],
        "cell int, seen double, spread double")
    tokens = parts.select(F.col(row).alias("row"), F.explode(f"{scored}.others").alias("key")).select(
        "row", F.shiftright("key", 6).alias("word"), F.col("key").bitwiseAND(F.lit(CLASSES * SIDES - 1)).cast("int").alias("cell"))
    here = F.coalesce(F.try_element_at("beside", F.col("cell").bitwiseAND(F.lit(SIDES - 1))), F.lit(0))
    chance = here * F.col("seen") + (F.coalesce("n", F.lit(0)) + 1) * F.col("spread")
    rests = (tokens.join(model.others, "word", "left").join(F.broadcast(cells), "cell")
             .groupBy(F.col("row").alias(other)).agg(F.sum(F.log(chance)).alias(rest)))
    size, total = F.col(f"{scored}.n_tokens"), F.col(f"{scored}.part") + F.coalesce(F.col(rest), F.lit(0.0))
    likelihood = F.struct(size.alias("n_tokens"), total.alias("log_likelihood"), F.when(size > 0, total / size).alias("mean_log"))
    return parts.join(rests, F.col(row) == F.col(other), "left").select(*keep, likelihood.alias("likelihood"))
