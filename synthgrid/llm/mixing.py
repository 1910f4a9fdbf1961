"""Mixes sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic.  The cells' token weights are
raked: scaled to the target share of each source, then of each language, then of each topic,
again and again until all three hold.  Documents are then drawn with
probabilities proportional to their cell's factor.  Where that is more than 1, all documents of the cell are
drawn and the other cells are raked again, so that the drawn tokens have the target shares too.
"""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synthgrid.config import reliable_checkpoint
from synthgrid.llm.blocks import LOWER, span_hashes, text_blocks, word_spans

MARGINS = ("source", "lang", "topic")
TOPIC_BITS = 3
TOLERANCE = 0.005
#: Raking goes on while so many rounds bring the sums a tenth closer to their targets.
PATIENCE = 6
_log = logging.getLogger(__name__)


def text_profile():
    """A column function: text to ``struct<tokens, topic>``.

    Tokens are words.  Texts that share much of their longer vocabulary tend to share a topic
    number: its bits are the signs of random projections of their word counts.
    """

    @F.arrow_udf("struct<tokens:bigint,topic:string>")
    def profile(texts: pa.Array) -> pa.Array:
        tokens, topics = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, _, data, bounds in text_blocks(texts):
            low = LOWER[data]
            starts, ends, firsts = word_spans(low, bounds)
            size = np.diff(firsts)
            doc = np.repeat(np.arange(len(size)), size)
            long = ends - starts > 4
            marks = span_hashes(low, starts[long], ends[long])
            topic = np.zeros(len(size), np.int64)
            for bit in range(TOPIC_BITS):
                sign = ((marks >> np.uint64(40 + bit)) & np.uint64(1)).astype(np.float64) * 2 - 1
                topic += (np.bincount(doc[long], sign, len(size)) > 0) << bit
            tokens.append(size)
            topics.append(topic)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(tokens)), pa.array(np.concatenate(topics)).cast(pa.string())], ["tokens", "topic"]
        )

    return profile.asNondeterministic()


def tempered_targets(cells: DataFrame, margin: str, power: float = 0.7) -> DataFrame:
    """``(margin, target)``: each value's share of all tokens, raised to ``power`` so that small ones gain."""
    shares = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raw"))
    total = shares.agg(F.sum("raw")).first()[0] or 1.0
    return shares.select(margin, (F.col("raw") / total).alias("target"))


def _fit(cells: DataFrame, wanted: dict[str, DataFrame], bounded: bool) -> DataFrame:
    """Scales ``weight`` by factors for each margin value until its sums meet ``wanted`` (margin, want).

    If ``bounded``, a cell counts for at most its ``tokens``: cells that reach them are held there, and the others of
    the same margin value make up for what is missing.  Ends when every sum is within ``TOLERANCE`` or when further
    rounds bring the sums no closer, as some sets of targets contradict each other.
    """
    most = F.col("tokens").cast("double") if bounded else F.lit(float("inf"))
    free = F.col("weight") < most
    gaps: list[float] = []
    while not gaps or gaps[-1] > TOLERANCE and (len(gaps) <= PATIENCE or gaps[-1] < 0.9 * gaps[-1 - PATIENCE]):
        cells = cells.withColumn("off", F.lit(0.0))
        for margin, want in wanted.items():
            now = cells.groupBy(margin).agg(
                F.sum(F.when(free, F.col("weight")).otherwise(0.0)).alias("free"),
                F.sum(F.when(free, 0.0).otherwise(most)).alias("held"),
            )
            ratio = F.col("want") / (F.col("free") + F.col("held"))
            factor = F.when(F.col("free") > 0, F.greatest((F.col("want") - F.col("held")) / F.col("free"), ratio / 2))
            change = now.join(want, margin).select(
                margin, F.coalesce(factor, F.least(F.lit(1.0), ratio)).alias("factor"), F.abs(1 / ratio - 1).alias("gap")
            )
            cells = cells.join(change, margin, "left").select(
                *MARGINS, "tokens", (F.col("weight") * F.coalesce("factor", F.lit(1.0))).alias("weight"),
                F.greatest("off", "gap").alias("off"),
            )
        cells = reliable_checkpoint(cells)
        gaps.append(cells.agg(F.max("off")).first()[0] or 0.0)
        cells = cells.drop("off")
    return cells


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with a column ``weight`` whose shares meet ``targets`` on every margin within ``TOLERANCE``.

    ``cells`` has ``tokens`` (over 0) and one column for each margin, without nulls.  Margin values without a
    target keep their weight.
    """
    cells = reliable_checkpoint(cells.withColumn("weight", F.col("tokens").cast("double")))
    total = cells.agg(F.sum("weight")).first()[0] or 0.0
    wanted = {name: target.select(name, (F.col("target") * total).alias("want")) for name, target in targets.items()}
    return _fit(cells, wanted, bounded=False)


def _scale(cells: DataFrame, keep: float) -> float:
    """The scale c at which tokens drawn with probability min(1, c * weight / tokens) are ``keep`` of all, on average."""
    factor = F.col("weight") / F.col("tokens")
    low, high = cells.agg(F.min(factor), F.max(factor)).first()
    if low is None:
        return 1.0
    low, high = keep / high, 1 / low
    for _ in range(3):
        grid = np.geomspace(low, high, 33)
        drawn = cells.agg(
            F.sum("tokens"), *[F.sum(F.col("tokens") * F.least(F.lit(1.0), factor * float(c))) for c in grid]
        ).first()
        place = int(np.searchsorted(np.array(drawn[1:]) / drawn[0], keep))
        low, high = grid[max(place - 1, 0)], grid[min(place, 32)]
    return float(high)


def draw_chances(raked: DataFrame, targets: dict[str, DataFrame], keep: float) -> DataFrame:
    """``raked`` with ``probability``, at which ``keep`` of all tokens are drawn and the drawn shares meet ``targets``.

    ``targets`` name every margin value.  A value whose target is more than all its tokens is drawn whole, and the
    others share the rest in proportion to their targets.
    """
    total = raked.agg(F.sum("tokens")).first()[0] or 0
    wanted = {}
    for name, target in targets.items():
        own = raked.groupBy(name).agg(F.sum("tokens").alias("tokens")).join(target, name)
        own = reliable_checkpoint(own.select(name, "tokens", (F.col("target") * total).alias("weight")))
        wanted[name] = own.select(name, F.least(F.col("tokens"), F.col("weight") * _scale(own, keep)).alias("want"))
    fitted = _fit(raked.withColumn("weight", F.col("weight") * keep), wanted, bounded=True)
    chance = fitted.select(*MARGINS, F.least(F.lit(1.0), F.col("weight") / F.col("tokens")).alias("probability"))
    return raked.join(chance, list(MARGINS))


def drawn_shares(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``(margin, value, target, drawn, whole)``: each margin value's target and expected share of the drawn tokens.

    ``whole`` tells that all its documents are drawn, so that only repeating them could raise the share.
    """
    drawn = F.sum(F.col("tokens") * F.col("probability"))
    total = cells.agg(drawn).first()[0] or 1.0
    parts = [
        cells.groupBy(name).agg((drawn / total).alias("drawn"), (drawn >= (1 - TOLERANCE) * F.sum("tokens")).alias("whole"))
        .join(target, name).select(F.lit(name).alias("margin"), F.col(name).alias("value"), "target", "drawn", "whole")
        for name, target in targets.items()
    ]
    return reduce(DataFrame.union, parts)


def _report(shares: DataFrame) -> None:
    """Logs the targets that the draw misses by over two hundredths, the largest misses first."""
    miss = F.abs(F.col("drawn") / F.col("target") - 1)
    for row in shares.where(miss > 0.02).orderBy(miss.desc()).limit(20).collect():
        _log.warning(
            "%s %r: target share %.4f, drawn share %.4f%s", row.margin, row.value.removeprefix("="), row.target, row.drawn,
            ", all its documents" if row.whole else "",
        )


def mix(docs: DataFrame, keep: float = 0.7, power: float = 0.7, into: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``into``: tokens, topic, weight, probability, sampled.

    ``weight`` is the factor by which raking changes the document's token weight, and
    ``probability`` its chance to be drawn, at which ``keep`` of all tokens are expected and sources, languages and
    topics get their target shares.  Targets that cannot be met without repeating documents are logged.  The
    draw depends on doc_id alone, or on the text of a row without one.  A null source or language is a value of its own.
    Texts without words have no tokens to weigh and are always drawn.  All rows and other columns stay; an earlier column
    ``into`` is replaced.
    """
    # The given columns travel in one struct, so that their names meet none of those used here.
    own = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_doc"),
                      text_profile()(F.col("text").cast("string")).alias("_profile"))
    key = lambda name: F.coalesce(F.concat(F.lit("="), F.col(f"_doc.{name}").cast("string")), F.lit(""))
    own = reliable_checkpoint(own.select(
        "_doc", F.col("_profile.tokens").alias("_tokens"), F.col("_profile.topic").alias("_topic"),
        key("source").alias("_source"), key("lang").alias("_lang"),
    ))
    cells = own.where("_tokens > 0").groupBy(*[F.col(f"_{name}").alias(name) for name in MARGINS]).agg(
        F.sum("_tokens").alias("tokens")
    )
    cells = reliable_checkpoint(cells)
    targets = {name: reliable_checkpoint(tempered_targets(cells, name, power)) for name in MARGINS}
    chances = reliable_checkpoint(draw_chances(rake(cells, targets), targets, keep))
    _report(drawn_shares(chances, targets))
    factors = chances.select(
        *[F.col(name).alias(f"_{name}") for name in MARGINS],
        (F.col("weight") / F.col("tokens")).alias("_weight"), F.col("probability").alias("_chance"),
    )
    chance = F.when(F.col("_tokens") > 0, F.col("_chance")).otherwise(1.0)
    named = F.when(F.col("_doc.doc_id").isNull(), F.xxhash64(F.lit("mix"), "_doc.text")).otherwise(
        F.xxhash64(F.lit("mix"), "_doc.doc_id"))
    draw = F.shiftrightunsigned(named, 11) / float(1 << 53)
    return own.join(factors, [f"_{name}" for name in MARGINS], "left").select(
        *[F.col(f"_doc.`{name}`") for name in docs.columns if name != into],
        F.struct(
            F.col("_tokens").alias("tokens"), F.col("_topic").alias("topic"), F.col("_weight").alias("weight"),
            chance.alias("probability"), (draw < chance).alias("sampled"),
        ).alias(into),
    )
