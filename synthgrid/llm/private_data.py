"""Finds personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns find the usual forms.  A linear-chain conditional random field over the shapes of neighbouring words,
trained from a small labelled table, adds spans that are written in other ways; each must still pass the checks of its
kind.  Lines are decoded by Viterbi, all lines of a block at once in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synthgrid.llm.blocks import LOWER, WHITE, span_hashes, text_blocks

KINDS = ("email", "ip", "card", "phone")
BLOCK_BYTES = 1 << 21
#: Labelled rows that the driver takes at most to train on.
TRAINING_ROWS = 5_000
LABELS = len(KINDS) + 1  # 0: no personal data

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_NUMBERS = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of name@domain; each name is looked for backwards from its sign, so long words cost no more than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > done and not _NOT_LOCAL.match(text, start - 1):
                start -= 1
            if start < at:
                yield start, domain.end()
                done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all spans in the usual forms, in order; kinds are places in ``KINDS``."""
    found = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    if _DIGITS.search(text):
        for match in _NUMBERS.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in match.group().split(".")):
                found.append((match.start(), 1, match.end()))
        for match in _CARD.finditer(text):
            digits = match.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
        for match in _PHONE.finditer(text):
            if 10 <= sum(map(len, _DIGITS.findall(match.group()))) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


#: An address written out: a name, a sign or word for "at", a host, and signs or words for "dot" before its other parts.
_WRITTEN_EMAIL = re.compile(
    r"(?i)[a-z0-9._%+-]+(?: ?@ ?| ?[\[(] ?(?:at|arroba|arobase) ?[\])] ?| (?:at|arroba|arobase) )[a-z0-9-]+"
    r"(?:(?:\.| \. | ?[\[(] ?(?:dot|punkt|punto|point) ?[\])] ?| (?:dot|punkt|punto|point) )[a-z0-9-]+)+")
_WRITTEN_NUMBER = re.compile(r"[+(]?[0-9][0-9 ()\[\]._/-]*[0-9]")


def _is_valid(text: str, kind: int) -> bool:
    """The checks of each kind, for spans that the model adds."""
    if kind == 0:
        return bool(_WRITTEN_EMAIL.fullmatch(text))
    if not _WRITTEN_NUMBER.fullmatch(text):
        return False
    numbers = _DIGITS.findall(text)
    digits = "".join(numbers)
    if kind == 1:
        return len(numbers) == 4 and all(len(part) < 4 and int(part) < 256 for part in numbers)
    if kind == 2:
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 7 <= len(digits) <= 15 and len(numbers) > 1


# Word shapes -------------------------------------------------------------------------------------------------------

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SIGNS, _LENGTHS = 128, 20
#: Signs by their code, numbers by length, words by length and capitals; the last one stands beyond a line's ends.
SHAPES = _SIGNS + _LENGTHS + 4 * 3 + 1
_AROUND = (-3, -2, -1, 0, 1, 2, 3)
_WORDS_AROUND = (-2, -1, 0, 1)


class Words(NamedTuple):
    """Words, numbers and single signs of some lines, with a feature table of one column for each kind of feature."""

    starts: np.ndarray
    ends: np.ndarray
    line: np.ndarray
    features: np.ndarray


def words_of(data: np.ndarray, bounds: np.ndarray, vocabulary: np.ndarray) -> Words:
    """Splits texts into words and looks up their features; ``vocabulary`` holds sorted hashes of known words."""
    kind = np.where(_LETTER[data], 1, np.where(_DIGIT[data], 2, np.where(WHITE[data], 0, 3))).astype(np.int8)
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == 3)
    fresh[bounds] = True
    cuts = np.flatnonzero(fresh)
    kinds = kind[cuts[:-1]] if len(data) else kind
    starts, ends, kinds = cuts[:-1][kinds > 0], cuts[1:][kinds > 0], kinds[kinds > 0]
    breaks = data == 10
    breaks[bounds[(bounds > 0) & (bounds < len(data))]] = True
    line = np.cumsum(breaks)[starts]

    size = np.minimum(ends - starts, _LENGTHS)
    capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    upper = np.minimum(capitals[ends] - capitals[starts], 2)
    letters = _SIGNS + _LENGTHS + np.minimum(size - 1, 3) * 3 + upper
    shape = np.where(kinds == 3, data[starts], np.where(kinds == 2, _SIGNS + size - 1, letters))
    hashes = span_hashes(LOWER[data], starts, ends)
    known = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
    word = np.where(vocabulary[known] == hashes, known + 1, 0) if len(vocabulary) else np.zeros(len(starts), int)

    def shifted(values: np.ndarray, by: int, outside: int) -> np.ndarray:
        out = np.full(len(values), outside)
        to, of = (slice(0, -by or None), slice(by, None)) if by >= 0 else (slice(-by, None), slice(0, by))
        out[to] = np.where(line[to] == line[of], values[of], outside)
        return out

    columns, first = [], 0
    for by in _AROUND:
        columns.append(first + shifted(shape, by, SHAPES - 1))
        first += SHAPES
    for by in _WORDS_AROUND:
        columns.append(first + shifted(word, by, 0))
        first += len(vocabulary) + 1
    glued = np.concatenate([[0], (starts[1:] == ends[:-1]).astype(int)])[: len(starts)]
    columns.append(first + glued + 2 * np.append(glued[1:], 0)[: len(starts)])
    return Words(starts, ends, line, np.stack(columns, axis=1).astype(np.int32) if len(starts) else np.zeros((0, 12), np.int32))


def _n_features(vocabulary: np.ndarray) -> int:
    return len(_AROUND) * SHAPES + len(_WORDS_AROUND) * (len(vocabulary) + 1) + 4


# The random field --------------------------------------------------------------------------------------------------


class Field(NamedTuple):
    """Weights of each feature and of each step from one label to the next."""

    vocabulary: np.ndarray
    weights: np.ndarray
    steps: np.ndarray


class _Lines(NamedTuple):
    """Lines from longest to shortest: position t of the first ``active[t]`` lines is word ``firsts[:active[t]] + t``."""

    firsts: np.ndarray
    sizes: np.ndarray
    active: np.ndarray


def _lines(line: np.ndarray) -> _Lines:
    firsts = np.flatnonzero(np.diff(line, prepend=-1))
    sizes = np.diff(np.append(firsts, len(line)))
    order = np.argsort(-sizes, kind="stable")
    longest = int(sizes.max(initial=0))
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), side="right")
    return _Lines(firsts[order], sizes[order], active)


def _scores(field: Field, features: np.ndarray) -> np.ndarray:
    total = field.weights[features[:, 0]]
    for column in features.T[1:]:
        total += field.weights[column]
    return total


def decoded(field: Field, words: Words) -> np.ndarray:
    """The most likely labels of all words, line by line."""
    firsts, sizes, active = _lines(words.line)
    scores = _scores(field, words.features)
    came = np.zeros(scores.shape, np.int8)
    best = scores[firsts]
    for t in range(1, len(active)):
        most = active[t]
        before = best[:most]
        top, source = before[:, :1] + field.steps[0], np.zeros((most, LABELS), np.int8)
        for label in range(1, LABELS):
            other = before[:, label : label + 1] + field.steps[label]
            better = other > top
            source[better] = label
            np.maximum(top, other, out=top)
        came[firsts[:most] + t] = source
        best[:most] = top + scores[firsts[:most] + t]
    labels = np.zeros(len(scores), np.int8)
    now = best.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        most = active[t]
        at = firsts[:most] + t
        labels[at] = now[:most]
        now[:most] = came[at, now[:most]]
    return labels


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def fit(words: Words, labels: np.ndarray, vocabulary: np.ndarray, rounds: int = 120, rate: float = 0.1) -> Field:
    """Fits the field by Adam on the conditional likelihood of the labels, with a small penalty on weights."""
    field = Field(vocabulary, np.zeros((_n_features(vocabulary), LABELS)), np.zeros((LABELS, LABELS)))
    if not len(labels):
        return field
    firsts, sizes, active = _lines(words.line)
    inner = np.flatnonzero(np.diff(words.line) == 0)
    seen = np.zeros_like(field.steps)
    np.add.at(seen, (labels[inner], labels[inner + 1]), 1)
    target = np.eye(LABELS)[labels]
    moments = [np.zeros_like(x) for x in (field.weights, field.weights, field.steps, field.steps)]
    for turn in range(1, rounds + 1):
        scores = _scores(field, words.features)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(active)):
            at = firsts[: active[t]] + t
            forward[at] += _log_sum(forward[at - 1][:, :, None] + field.steps, 1)
        for t in range(len(active) - 1, 0, -1):
            at = firsts[: active[t]] + t
            backward[at - 1] = _log_sum(field.steps + (scores[at] + backward[at])[:, None, :], 2)
        whole = np.zeros(len(scores))
        whole[firsts] = _log_sum(forward[firsts + sizes - 1], 1)
        whole = whole[np.maximum.accumulate(np.where(np.diff(words.line, prepend=-1) != 0, np.arange(len(scores)), 0))]
        error = np.exp(forward + backward - whole[:, None]) - target
        pairs = np.exp(forward[inner][:, :, None] + field.steps + (scores + backward)[inner + 1][:, None, :] - whole[inner][:, None, None])
        slope = np.stack([np.bincount(words.features.ravel(), np.repeat(error[:, k], words.features.shape[1]),
                                      len(field.weights)) for k in range(LABELS)], axis=1)
        for values, mean, square, push in ((field.weights, *moments[:2], slope), (field.steps, *moments[2:], pairs.sum(axis=0) - seen)):
            push = push / len(firsts) + 1e-4 * values
            mean += 0.1 * (push - mean)
            square += 0.01 * (push * push - square)
            values -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return Field(vocabulary, field.weights.astype(np.float32), field.steps.astype(np.float32))


def learn(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Field:
    """Trains from ``labelled(text, spans)``; at most ``rows`` of it, chosen by a hash of the text.

    ``spans`` lists ``(kind, start, end)`` in code points, ends exclusive.
    """
    sample = labelled.select("text", "spans").where("text is not null").orderBy(F.xxhash64("text"), "text").limit(rows).toArrow()
    texts = sample.column("text").to_pylist()
    blocks = list(text_blocks(pa.array(texts, pa.string()), 1 << 40))
    if not blocks:
        return fit(words_of(np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(0, np.uint64)), np.zeros(0, int), np.zeros(0, np.uint64))
    _, _, data, bounds = blocks[0]
    plain = words_of(data, bounds, np.zeros(0, np.uint64))
    hashes, times = np.unique(span_hashes(LOWER[data], plain.starts, plain.ends)[_LETTER[data[plain.starts]]], return_counts=True)
    vocabulary = hashes[times >= 3]
    words = words_of(data, bounds, vocabulary)
    labels = np.zeros(len(words.starts), int)
    for text, spans, first in zip(texts, sample.column("spans").to_pylist(), bounds):
        for span in spans or []:
            start = first + len(text[: span["start"]].encode())
            end = first + len(text[: span["end"]].encode())
            labels[(words.starts >= start) & (words.ends <= end)] = KINDS.index(span["kind"]) + 1
    return fit(words, labels, vocabulary)


# Whole texts -------------------------------------------------------------------------------------------------------


def _added(field: Field, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(document, start byte, kind, end byte)`` of the runs of words that the field labels."""
    words = words_of(data, bounds, field.vocabulary)
    if not len(words.starts):
        return
    labels = decoded(field, words)
    fresh = (np.diff(labels, prepend=0) != 0) | (np.diff(words.line, prepend=-1) != 0)
    firsts = np.flatnonzero(fresh)
    lasts = np.append(firsts[1:], len(labels)) - 1
    chosen = labels[firsts] > 0
    firsts, lasts = firsts[chosen], lasts[chosen]
    owner = np.searchsorted(bounds, words.starts[firsts], side="right") - 1
    yield from zip(owner.tolist(), (words.starts[firsts] - bounds[owner]).tolist(), (labels[firsts] - 1).tolist(),
                   (words.ends[lasts] - bounds[owner]).tolist())


def _part_of_word(raw: np.ndarray, cut: int) -> bool:
    """Whether letters or digits stand on both sides of ``cut``."""
    return 0 < cut < len(raw) and bool((_LETTER | _DIGIT)[raw[cut - 1 : cut + 1]].all())


def _spans(texts: pa.Array, field: Field) -> tuple[list[list[tuple]], list[list[tuple]]]:
    """The spans of the usual forms and those that the field adds, for each text."""
    usual, added = [], []
    for first, last, data, bounds in text_blocks(texts, BLOCK_BYTES):
        known = texts[first:last].to_pylist()
        usual += [pattern_spans(text) for text in known]
        more: list[list[tuple]] = [[] for _ in known]
        for owner, start, kind, end in _added(field, data, bounds):
            raw = data[bounds[owner] : bounds[owner + 1]]
            if _part_of_word(raw, start) or _part_of_word(raw, end) or not _is_valid(raw[start:end].tobytes().decode(errors="replace"), kind):
                continue
            start, end = (int(np.count_nonzero((raw[:x] & 0xC0) != 0x80)) for x in (start, end))
            if all(end <= a or b <= start for a, _, b in usual[first + owner]):
                more[owner].append((start, kind, end))
        added += more
    return usual, added


def with_private_spans(docs: DataFrame, field: Field, into: str = "private") -> DataFrame:
    """Adds ``into``: the spans ``usual`` and ``added`` of each whole text, in order of their starts.

    A span is ``(start, kind, end)`` in code points, end exclusive.  Added spans never overlap a usual one.  A text that
    is null or empty has none.  All other columns and rows stay.
    """
    span = "array<struct<start:bigint,kind:int,end:bigint>>"

    @F.arrow_udf(f"struct<usual:{span},added:{span}>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
        lists = _spans(pc.fill_null(texts, ""), field)
        columns = []
        for spans in lists:
            flat = np.array([x for row in spans for x in row], np.int64).reshape(-1, 3)
            cuts = np.concatenate([[0], np.cumsum([len(row) for row in spans])]).astype(np.int32)
            parts = [pa.array(flat[:, 0]), pa.array(flat[:, 1].astype(np.int32)), pa.array(flat[:, 2])]
            columns.append(pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(parts, ["start", "kind", "end"])).cast(kind))
        return pa.StructArray.from_arrays(columns, ["usual", "added"])

    return docs.withColumn(into, find.asNondeterministic()(F.col("text").cast("string")))


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of ``kind``."""
    # The function takes the span alone: a second parameter would get the span's place in the list.
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("bigint")


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
