"""The corpus pipeline's stages keep columns of any name, and line dedup equals a brute-force version."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from synthgrid.llm import line_dedup

CLASHES = ["drop", "language", "mix", "row", "_row", "_tokens", "_source", "tokens", "_owner", "h1", "links", "_doc"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:4])
def test_stages_keep_columns_with_clashing_names(spark, name, stage):
    choice = random.Random(6)
    words = "the of and house river thing walks over".split()
    rows = [(i, " ".join(choice.choice(words) for _ in range(40)), "en" if i % 3 else None, f"s{i % 2}", 200, *range(len(CLASHES)))
            for i in range(30)] + [(None, None, None, None, None, *range(len(CLASHES)))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                 + ", ".join(f"{c} int" for c in CLASHES))
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    kept = out.collect()
    assert kept and all(tuple(r)[5:] == tuple(range(len(CLASHES))) for r in kept)
    if name == "language_id":
        assert {r.lang for r in kept} == {"en"}


def test_line_dedup_matches_brute_force(spark):
    choice = random.Random(9)
    lines = [f"line {i} " + "x" * 40 for i in range(25)] + ["short", "", "é" * 40]
    texts = {i: "\n".join(choice.choice(lines) + choice.choice(["", " ", "\t"]) for _ in range(choice.randrange(8))) for i in range(120)}
    key = lambda line: line.strip(" \t\r\n\v\f").lower()
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        kept = [line for line in text.split("\n")
                if len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == i]
        want[i] = "\n".join(kept)
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()} == want
