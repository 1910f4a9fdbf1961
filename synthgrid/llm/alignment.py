"""Aligns the tokens that two tokenizers make of the same text.

In each batch, ``merge_asof`` finds for every token the other side's token that covers its start; both directions
together give all overlapping pairs.  Where two such tokens end together, the text falls into groups that both sides
cover exactly, and the two tokens are linked.  One of two linked tokens ends with the other, so the number of different
links is bounded by the vocabularies, however large the corpus is.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint
from synthgrid.llm.blocks import text_blocks

BLOCK_BYTES = 1 << 19
#: Texts whose links are summed at a time.
_SUMMED_ROWS = 500
#: The split pattern of byte-level vocabularies.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts without a break are left to the slower encoder, which needs no stack for them.
_LONG_TEXT = 200_000
_loaded: dict[str, "Vocabulary"] = {}


class Vocabulary(NamedTuple):
    """A tokenizer: ``encode`` takes texts, ``tokens`` holds each id's bytes."""

    encode: object
    tokens: pa.Array


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level(path: str) -> Vocabulary:
    """A byte-level tokenizer file; special tokens' strings in a text are plain text."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters = _byte_letters()
    special = {token["id"] for token in stored["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, word)): i for word, i in stored["model"]["vocab"].items() if i not in special}
    fast = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cache
    def plain() -> Tokenizer:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(texts: list[str]) -> list[list[int]]:
        return [fast.encode_ordinary(" " + text) if len(text) < _LONG_TEXT
                else plain().encode(" " + text, add_special_tokens=False).ids for text in texts]

    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, i in ranks.items():
        table[i] = token
    return Vocabulary(encode, pa.array(table, pa.large_binary()))


def sentence_pieces(path: str) -> Vocabulary:
    """A piece model with byte fallback, which puts a space before each text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    table = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
             else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), pa.array(table, pa.large_binary()))


def _vocabulary(path: str) -> Vocabulary:
    if path not in _loaded:
        _loaded[path] = sentence_pieces(path) if path.endswith(".model") else byte_level(path)
    return _loaded[path]


class Tokens(NamedTuple):
    """All tokens of some texts: ids, byte ends within the texts' joined bytes, and each text's first token."""

    ids: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def _tokenised(vocabulary: Vocabulary, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Ids of each text, and whether their bytes are those of a space and the text."""
    ids = [np.array(x, np.int64) for x in vocabulary.encode(texts)]
    joined = vocabulary.tokens.take(pa.array(np.concatenate([*ids, np.zeros(0, np.int64)])))
    cuts = np.frombuffer(joined.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum([len(x) for x in ids])])]
    data = memoryview(joined.buffers()[2] or b"")
    same = [bytes(data[a:b]) == b" " + text.encode() for a, b, text in zip(cuts, cuts[1:], texts)]
    return ids, np.array(same, bool)


def _placed(vocabulary: Vocabulary, ids: list[np.ndarray]) -> Tokens:
    firsts = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int64)
    ids = np.concatenate([*ids, np.zeros(0, np.int64)])
    return Tokens(ids, np.cumsum(pc.binary_length(vocabulary.tokens).to_numpy()[ids]), firsts)


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens that share bytes."""
    frames = []
    for side, name in ((a, "a"), (b, "b")):
        text = np.repeat(np.arange(len(side.firsts) - 1), np.diff(side.firsts))
        start = np.concatenate([[0], side.ends[:-1]])[: len(side.ids)]
        frames.append(pd.DataFrame({"text": text, "start": start, name: np.arange(len(start)), f"{name}_start": start}))
    first = pd.merge_asof(frames[0], frames[1], on="start", by="text")
    second = pd.merge_asof(frames[1], frames[0], on="start", by="text")
    second = second[second["a_start"] < second["b_start"]]  # equal starts are in the first half
    return (np.concatenate([first["a"], second["a"]]).astype(np.int64),
            np.concatenate([first["b"], second["b"]]).astype(np.int64))


def _written(a: Tokens, b: Tokens, shared: np.ndarray) -> tuple[pa.Buffer, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3``, and where each text's groups start in it."""
    order, marks = np.zeros(len(a.ids) + len(b.ids), np.int64), []
    for side, other, late, last in ((a, b, False, 1), (b, a, True, 2)):
        group = np.searchsorted(shared, side.ends)  # shared ends before this token's end
        limits = np.concatenate([[0], np.searchsorted(other.ends, shared, side="right")])
        order[np.arange(len(side.ids)) + limits[group + late]] = np.arange(len(side.ids)) + late * len(a.ids)
        mark = np.where(side.ends == shared[group], last, 0) if len(shared) else np.zeros(0, int)
        if late:
            mark[side.firsts[1:][np.diff(side.firsts) > 0] - 1] = 3
        marks.append(mark)
    ids = pa.array(np.concatenate([a.ids, b.ids])[order]).cast(pa.large_string())
    after = pa.array([",", "|", ";", ""], pa.large_string()).take(pa.array(np.concatenate(marks)[order]))
    joined = pc.binary_join_element_wise(ids, after, pa.scalar("", pa.large_string()))
    cuts = np.frombuffer(joined.buffers()[1], np.int64)[a.firsts + b.firsts]
    return joined.buffers()[2], cuts


def _aligned(texts: pa.Array, a: Vocabulary, b: Vocabulary) -> list[pa.Array]:
    """Columns ``n_a`` to ``groups`` for some texts."""
    known = texts.to_pylist()
    ids_a, same_a = _tokenised(a, known)
    ids_b, same_b = _tokenised(b, known)
    nothing = np.zeros(0, np.int64)
    usable = [x and y and bool(text) for x, y, text in zip(same_a, same_b, known)]
    side_a = _placed(a, [x if ok else nothing for x, ok in zip(ids_a, usable)])
    side_b = _placed(b, [x if ok else nothing for x, ok in zip(ids_b, usable)])
    pair_a, pair_b = overlaps(side_a, side_b)
    text_of_pair = np.searchsorted(side_a.firsts, pair_a, side="right") - 1
    together = side_a.ends[pair_a] == side_b.ends[pair_b]
    links = np.sort(pair_a[together])
    partner = np.searchsorted(side_b.ends, side_a.ends[links])
    firsts = np.searchsorted(links, side_a.firsts)
    data, cuts = _written(side_a, side_b, side_a.ends[links])
    per_text = np.bincount(text_of_pair, minlength=len(known)) if len(known) else nothing
    keys = side_a.ids[links] << 32 | side_b.ids[partner]
    groups = pa.LargeStringArray.from_buffers(len(known), pa.py_buffer(np.ascontiguousarray(cuts)), data or pa.py_buffer(b""))
    return [pa.array(np.diff(side_a.firsts)), pa.array(np.diff(side_b.firsts)), pa.array(np.diff(firsts)),
            pa.array(per_text.astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(keys)), groups.cast(pa.string())]


def token_groups(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_overlaps, links, groups)`` of each document's whole text.

    ``groups`` lists the ids of both sides, ``a1,a2|b1;a3|b2,b3``.  Each entry of ``links`` is a pair of ids whose
    tokens end together, once for each occurrence: the first id times 2**32 plus the second.  A text that is null,
    empty, or changed by a tokenizer has no tokens: zeros, no links and empty groups.  Paths ending in ``.model`` are
    piece models, others byte-level files; executors read them under the same path.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a, b = _vocabulary(a_path), _vocabulary(b_path)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for block in text_blocks(texts, BLOCK_BYTES):
                part = slice(block.first, block.last)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], *_aligned(texts[part], a, b)],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "links", "groups"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text")).mapInArrow(
        align, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, links array<bigint>, groups string")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(link, count, best)``: how often each pair is linked, and whether no other pair of its second id is more often."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("count"))
    counts = reliable_checkpoint(counts)
    second = F.col("link").bitwiseAND(F.lit(2**32 - 1))
    most = counts.groupBy(second.alias("second")).agg(F.max("count").alias("most"))
    return counts.withColumn("second", second).join(most, "second").select(
        "link", "count", (F.col("count") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replaces ``links`` by ``n_links``, ``n_best`` and ``count_sum``, the sum of the links' counts in all rows.

    The table of counts has at most as many rows as the tokens of both vocabularies have bytes, a few hundred
    thousand, so every executor gets a copy.
    """
    aligned = reliable_checkpoint(aligned)
    table = link_counts(aligned).toArrow().sort_by("link")
    shared = aligned.sparkSession.sparkContext.broadcast(
        tuple(table.column(name).to_numpy() for name in ("link", "count", "best")))

    @F.arrow_udf("struct<n_links:bigint,n_best:bigint,count_sum:bigint>")
    def summed(links: pa.Array) -> pa.Array:
        known, counts, best = shared.value
        sums = [np.zeros((0, 3), np.int64)]
        for first in range(0, len(links), _SUMMED_ROWS):
            part = links[first : first + _SUMMED_ROWS]
            at = np.searchsorted(known, part.flatten().to_numpy())
            cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(part).to_numpy(), dtype=np.int64)])
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[cuts])
            sums.append(np.stack([np.diff(cuts), total(best[at]), total(counts[at])], axis=1))
        return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(sums).T)), ["n_links", "n_best", "count_sum"])

    names = [c for c in aligned.columns if c != "links"]
    return aligned.select(*names, summed("links").alias("_sums")).select(*names, "_sums.*")
