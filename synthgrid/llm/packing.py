"""Packs tokenised documents into sequences of fixed length with a grouping genetic algorithm.

Pieces are dealt into shards of bounded size.  Several islands evolve packings of each shard:
a crossover injects whole well-filled bins of one packing into another, removes the bins that hold the
same pieces, and puts the displaced pieces back by best fit.  After every epoch each island's best packing
also goes to the next island of its shard.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces that one shard holds on average.
SHARD_PIECES = 32_000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 12, 4
_CACHED_WORDS = 120_000
_MARKS = "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"
#: Byte-level vocabularies write each byte as a letter: printable Latin-1 as itself, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(256 + i) for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_tokenizers: dict[str, "WordTokenizer"] = {}


class WordTokenizer:
    """Encodes texts with a tokenizer that never merges across white space, remembering each word's ids."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {"": b""}

    def _learn(self, word: str) -> bytes:
        """Ids of a word in lower case: its letters, then the marks that follow them, are merged apart.

        Marks after another symbol, as in ``dogs'.``, are merged with it, so such a word is encoded whole.
        """
        stem = word.rstrip(_MARKS)
        if stem != word and stem[-1:].isalnum() and stem in self.words:
            ids = self.words[stem] + (self.words.get(word[len(stem) :]) or self._learn_other(word[len(stem) :]))
        elif stem.isalpha() and max(stem) < "\u0250":
            raw = stem if stem.isascii() else "".join(map(_BYTE_LETTERS.__getitem__, stem.encode()))
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(raw)]).tobytes()
            if stem != word:
                self.words[stem] = ids
                ids += self.words.get(word[len(stem) :]) or self._learn_other(word[len(stem) :])
        else:
            return self._learn_other(word)
        self.words[word] = ids
        return ids

    def _learn_other(self, word: str) -> bytes:
        ids = self.words[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        exact = "<|" in text or "Σ" in text or "İ" in text  # here lower case depends on more than the letter
        words = (text if exact else text.lower()).replace("\n", " ").split(" ")
        if len(self.words) > _CACHED_WORDS:
            self.words = {"": b""}
        known, learn = self.words, self._learn_other if exact else self._learn
        for word in set(words).difference(known):
            learn(word)
        return b"".join(map(known.__getitem__, words))


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each text's ids and an end id, cut after every ``most``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_path).encode
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            row, start, length, crc = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for low in range(0, len(ids), 4 * most):
                    piece = ids[low : low + 4 * most]
                    row.append(i)
                    start.append(low // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
            start = np.array(start, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())), pa.array((start // most).astype(np.int32)),
                    pa.array(start), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def _best_fit(sizes: list[int], items: list[int], bins: list[list[int]], free: list[int], most: int) -> None:
    """Puts each item into the fullest bin that has room, or into a new one."""
    by_free: list[list[int]] = [[] for _ in range(most + 1)]
    open_sizes = 0
    for number, room in enumerate(free):
        by_free[room].append(number)
        open_sizes |= 1 << room
    for item in items:
        fitting = open_sizes >> sizes[item]
        if fitting:
            room = sizes[item] + (fitting & -fitting).bit_length() - 1
            number = by_free[room].pop()
            if not by_free[room]:
                open_sizes ^= 1 << room
        else:
            room, number = most, len(bins)
            bins.append([])
            free.append(most)
        bins[number].append(item)
        free[number] = room = room - sizes[item]
        by_free[room].append(number)
        open_sizes |= 1 << room


def _packed(sizes: list[int], items: list[int], most: int, bins: list[list[int]] | None = None) -> list[list[int]]:
    bins = bins or []
    free = [most - sum(sizes[i] for i in own) for own in bins]
    _best_fit(sizes, items, bins, free, most)
    return bins


def _cost(sizes: list[int], bins: list[list[int]], most: int) -> tuple[int, float]:
    """Fewer bins first; among as many, uneven filling, which leaves room that can be used."""
    return len(bins), -sum((sum(sizes[i] for i in own) / most) ** 2 for own in bins)


def _crossover(sizes: list[int], giver: list[list[int]], taker: list[list[int]], most: int, random) -> list[list[int]]:
    full = [own for own in giver if sum(sizes[i] for i in own) >= most - random.integers(0, 1 + most // 64)]
    injected = [full[i] for i in np.flatnonzero(random.random(len(full)) < 0.5)]
    held = {item for own in injected for item in own}
    kept = [own for own in taker if held.isdisjoint(own)]
    loose = [item for own in taker if not held.isdisjoint(own) for item in own if item not in held]
    weakest = sorted(range(len(kept)), key=lambda i: sum(sizes[x] for x in kept[i]))[: 1 + len(kept) // 50]
    loose += [item for i in weakest for item in kept[i]]
    gone = set(weakest)
    child = [list(own) for own in injected] + [list(own) for i, own in enumerate(kept) if i not in gone]
    return _packed(sizes, sorted(loose, key=sizes.__getitem__, reverse=True), most, child)


def evolve(sizes: list[int], elites: list[list[int]], most: int, seed: int) -> list[int]:
    """The bin of each item in the best packing found; stops at the fewest bins that could hold all.

    ``elites`` are earlier packings in the same form.
    """
    random = np.random.default_rng(seed)
    least = -(-sum(sizes) // most)
    population = []
    for elite in elites:
        bins: dict[int, list[int]] = {}
        for item, number in enumerate(elite):
            bins.setdefault(number, []).append(item)
        population.append(list(bins.values()))
    while len(population) < POPULATION and min(map(len, population), default=least + 1) > least:
        blur = np.array(sizes) * (1 + 0.1 * len(population) * random.random(len(sizes)))
        population.append(_packed(sizes, np.argsort(-blur, kind="stable").tolist(), most))
    cost = lambda bins: _cost(sizes, bins, most)
    for _ in range(GENERATIONS):
        population.sort(key=cost)
        if len(population[0]) <= least:
            break
        a, b = random.choice(len(population), 2, replace=False)
        population[-1] = min(population[-1], _crossover(sizes, population[min(a, b)], population[max(a, b)], most, random), key=cost)
    best = min(population, key=cost, default=[])
    number = [0] * len(sizes)
    for i, own in enumerate(best):
        for item in own:
            number[item] = i
    return number


def _evolve_batches(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            elite = evolve(row["sizes"], row["elites"], most, row["shard"] * ISLANDS + row["island"] + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["shard"]], pa.int64()), pa.array([row["island"]], pa.int32()),
                    pa.array([elite], pa.list_(pa.int32())), pa.array([max(elite, default=-1) + 1], pa.int32()),
                ],
                names=["shard", "island", "elite", "bins"],
            )


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``most`` tokens.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` from 1 to ``most``.  Offsets have no gaps.  Other columns stay.
    """
    pieces = reliable_checkpoint(pieces.withColumn("_row", F.struct("doc_id", "piece", F.monotonically_increasing_id())))
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("_row"), F.lit(shards)))
    items = reliable_checkpoint(
        pieces.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("_row", "length"))).alias("items"))
    )
    work = items.select(
        "shard", F.col("items.length").cast("array<int>").alias("sizes"),
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
    )
    elites = None
    for _ in range(EPOCHS):
        if elites is None:
            task = work.withColumn("elites", F.array().cast("array<array<int>>"))
        else:
            moved = elites.select("shard", ((F.col("island") + 1) % ISLANDS).alias("island"), "elite")
            known = elites.select("shard", "island", "elite").union(moved).groupBy("shard", "island")
            task = work.join(known.agg(F.collect_list("elite").alias("elites")), ["shard", "island"])
        elites = reliable_checkpoint(
            task.select("shard", "island", "sizes", "elites")
            .repartition("shard", "island")
            .mapInArrow(lambda batches: _evolve_batches(batches, most), "shard bigint, island int, elite array<int>, bins int")
        )
    best = elites.groupBy("shard").agg(F.min_by("elite", F.struct("bins", "island")).alias("elite"))
    placed = (
        items.join(best, "shard")
        .select("shard", F.explode(F.arrays_zip(F.col("items._row").alias("_row"), F.col("elite").alias("bin"))).alias("x"))
        .select(F.col("x._row").alias("_row"), (F.col("shard") * (1 << 32) + F.col("x.bin")).alias("sequence_id"))
    )
    order = Window.partitionBy("sequence_id").orderBy("_row")
    return (
        pieces.join(placed, "_row")
        .withColumn("offset", F.sum("length").over(order) - F.col("length"))
        .drop("_row", "shard")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR, which executors see
    under the same path.  A null or empty text is one piece of one end id; rows with the same or a null
    doc_id are packed one by one.  An empty table gives no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, most), most)
