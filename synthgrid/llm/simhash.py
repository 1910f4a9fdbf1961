"""SimHash near-duplicates, found by joining a binary trie of fingerprints with itself.

A document's fingerprint has a bit set where over half of its word-shingle
hashes have it.  Documents whose fingerprints differ in few bits are linked.

The trie is spread over the cluster by its upper levels: a table of trie nodes
(prefixes) is split until each holds a bounded number of fingerprints, and the
node pairs are descended together by joins that drop a pair as soon as its
prefixes differ in too many bits.  The remaining node pairs are descended to
the single fingerprints inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint
from synthgrid.llm.blocks import text_blocks
from synthgrid.llm.names import spare_name
from synthgrid.llm.components import block_stars, connected_components
from synthgrid.operators.indexing import row_index_with_count

LEVEL_BITS = 4
NODE_ROWS = 1 << 14
PAIRS_AT_ONCE = 1 << 18


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one text: A-Z in lower case, words split at ASCII white space.

    Shingles are space-joined and hashed by XXH64 with seed 42, repeats included.
    A text with fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1 :])] or [digest(joined, 42)]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most).view(">i8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.zeros(batch.num_rows, dtype=np.int64)
        texts = batch.column(batch.num_columns - 1)
        for first, last, data, bounds in text_blocks(texts):
            raw, cuts = data.tobytes(), bounds.tolist()
            marks[first:last] = [simhash(raw[a:b], shingle_words) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(marks)], names=[*batch.schema.names[:-1], "fingerprint"]
        )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint bigint)`` per row of ``docs``; a null text counts as empty."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), "doc_id bigint, fingerprint bigint"
    )


def _prefix(column: str, bits: int):
    return F.shiftrightunsigned(F.col(column), 64 - bits)


def _trie_pairs(marks: DataFrame, budget: int) -> DataFrame:
    """Leaf pairs ``(low_bits, low, high_bits, high)`` of the upper trie that may hold linked fingerprints."""
    depth, open_pairs, done = 0, None, None
    steps = F.explode(F.sequence(F.lit(0).cast("long"), F.lit((1 << LEVEL_BITS) - 1).cast("long")))
    while True:
        depth += LEVEL_BITS
        nodes = reliable_checkpoint(
            marks.groupBy(_prefix("fingerprint", depth).alias("node")).agg(F.count("*").alias("rows"))
        )
        left = nodes.select(F.col("node").alias("a"), F.col("rows").alias("a_rows"))
        right = nodes.select(F.col("node").alias("b"), F.col("rows").alias("b_rows"))
        if open_pairs is None:
            pairs = left.select("a", "a_rows", steps.alias("b"))
        else:
            pairs = (
                left.withColumn("up", F.shiftright("a", LEVEL_BITS))
                .join(open_pairs.select(F.col("a").alias("up"), F.col("b").alias("b_up")), "up")
                .select("a", "a_rows", "b_up", steps.alias("step"))
                .select("a", "a_rows", (F.shiftleft("b_up", LEVEL_BITS) + F.col("step")).alias("b"))
            )
        pairs = pairs.where((F.col("a") <= F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= budget))
        pairs = reliable_checkpoint(pairs.join(right, "b"))
        small = (F.greatest("a_rows", "b_rows") <= NODE_ROWS) | F.lit(depth >= 64)
        leaves = pairs.where(small).select(F.lit(depth).alias("depth"), "a", "b")
        done = leaves if done is None else done.union(leaves)
        open_pairs = pairs.where(~small)
        if open_pairs.isEmpty():
            return done


def _descend(left: np.ndarray, right: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two sorted arrays whose values differ in at most ``budget`` bits.

    Node pairs are ranges of both arrays.  All pairs of a level descend at once;
    each is split by the next bit, charged where the bits differ, and dropped
    when its errors exceed the budget.  Small pairs are compared directly.
    """
    found_a, found_b = [], []
    stack = [(np.array([[0, len(left), 0, len(right)]]), np.zeros(1, np.int64), 63)]
    while stack:
        nodes, errors, bit = stack.pop()
        if len(nodes) > PAIRS_AT_ONCE:
            half = len(nodes) // 2
            stack += [(nodes[:half], errors[:half], bit), (nodes[half:], errors[half:], bit)]
            continue
        sizes = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2])
        small = (sizes <= 16) | (bit < 0)
        if small.any():
            lo, hi, counts = nodes[small, 0], nodes[small, 2], sizes[small]
            width = nodes[small, 3] - hi
            owner = np.repeat(np.arange(len(counts)), counts)
            step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            a, b = lo[owner] + step // width[owner], hi[owner] + step % width[owner]
            near = np.bitwise_count(left[a] ^ right[b]) <= budget
            found_a.append(a[near])
            found_b.append(b[near])
            nodes, errors = nodes[~small], errors[~small]
        if not len(nodes):
            continue
        mask = np.uint64((1 << bit) - 1)
        cuts = []
        for values, column in ((left, 0), (right, 2)):
            head = (values[nodes[:, column]] >> np.uint64(bit)) | np.uint64(1)
            cut = np.searchsorted(values, head << np.uint64(bit))
            cuts.append(np.clip(cut, nodes[:, column], nodes[:, column + 1]))
        kids, costs = [], []
        for x in (0, 1):
            for y in (0, 1):
                kid = np.stack([
                    cuts[0] if x else nodes[:, 0], nodes[:, 1] if x else cuts[0],
                    cuts[1] if y else nodes[:, 2], nodes[:, 3] if y else cuts[1],
                ], axis=1)
                cost = errors + (x != y)
                live = (kid[:, 0] < kid[:, 1]) & (kid[:, 2] < kid[:, 3]) & (cost <= budget)
                kids.append(kid[live])
                costs.append(cost[live])
        if sum(map(len, kids)):
            stack.append((np.concatenate(kids), np.concatenate(costs), bit - 1))
    return np.concatenate(found_a or [np.zeros(0, int)]), np.concatenate(found_b or [np.zeros(0, int)])


def _join_nodes(rows, budget: int):
    """Links within one pair of trie nodes, as a star from each connected group's first member."""
    import pandas as pd

    rows = rows.sort_values("fingerprint")
    own, other = rows[rows.side == 0], rows[rows.side == 1]
    if other.empty:
        other = own
    left, right = own.fingerprint.to_numpy().view(np.uint64), other.fingerprint.to_numpy().view(np.uint64)
    order_a, order_b = np.argsort(left), np.argsort(right)
    a, b = _descend(left[order_a], right[order_b], budget)
    a, b = block_stars(own.doc_id.to_numpy()[order_a[a]], other.doc_id.to_numpy()[order_b[b]])
    return pd.DataFrame({"a": a, "b": b})


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint bigint, component_id)`` for every row of ``docs``.

    Two fingerprints differing in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included.  Texts without words share fingerprint 0 and link like others.  Equal texts share a
    fingerprint.  Rows whose doc_id is null get the component of their
    fingerprint, or null if no row with an id shares it.  An empty table gives no rows.
    """
    marked = reliable_checkpoint(fingerprints(docs, shingle_words))
    marks = reliable_checkpoint(
        marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    leaves = _trie_pairs(marks, max_bits)
    sides = F.when(F.col("a") == F.col("b"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    leaves = leaves.select("depth", "a", "b", F.explode(sides).alias("side")).withColumn(
        "node", F.when(F.col("side") == 0, F.col("a")).otherwise(F.col("b"))
    )
    depths = [row.depth for row in leaves.select("depth").distinct().collect()]
    sent = None
    for depth in depths:
        part = marks.withColumn("node", _prefix("fingerprint", depth)).join(
            leaves.where(F.col("depth") == depth), "node"
        )
        sent = part if sent is None else sent.union(part)
    if sent is None:
        return marked.withColumn("component_id", F.col("doc_id"))
    links = sent.groupBy("depth", "a", "b").applyInPandas(lambda rows: _join_nodes(rows, max_bits), "a bigint, b bigint")
    groups = connected_components(links)
    labels = marks.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return marked.join(labels, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group, the one with the smallest doc_id; all columns stay.

    Where ids are null or repeated, each row is judged by its own text, and rows without an id come last.
    """
    row, nameless = spare_name(docs, "row"), spare_name(docs, "nameless")
    if _identified(docs):
        rows = docs.withColumn(row, F.col("doc_id"))
    else:
        rows, _ = row_index_with_count(docs.withColumn(nameless, F.col("doc_id").isNull()), [nameless, "doc_id", "text"], row)
    groups = near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words, max_bits)
    extra = groups.where("component_id <> doc_id").select(F.col("doc_id").alias(row))
    return rows.join(extra, row, "left_anti").select(*docs.columns)


def _identified(docs: DataFrame) -> bool:
    return docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()
