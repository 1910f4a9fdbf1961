"""Operators checked against brute force on small rows that the tests make up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from synthgrid.llm import (
    edit_fingerprint, language, line_dedup, lm_scoring, mixing, packing, quality, repeats, simhash, vector_search,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [None, "", " \n\t", "...", "é", "word", "word", "x" * 5000]


def made_up_texts(count=60):
    choice = random.Random(3)
    words = {"en": "the of and house river thing walks over".split(), "de": "der und über straße läuft großes haus wir".split()}
    rows = []
    for i in range(count):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(choice.choice(words[lang]) for _ in range(30)), lang, f"s{i % 3}", 150))
    return rows + [(count + i, text, None, None, None) for i, text in enumerate(ODD)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3).cache()


def _covered(texts, length):
    seen = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(x and not (i and gone[i - 1]) for i, x in enumerate(gone))
        yield len(text), sum(gone), runs, bytes(b for b, x in zip(text, gone) if not x)


@pytest.mark.parametrize("crowd", [40_000, 3, 1])
def test_repeats_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    choice = random.Random(5)
    base = "".join(choice.choice("ab") for _ in range(300))
    texts = []
    for _ in range(70):
        start = choice.choice([0, choice.randrange(200)])
        part = base[start : start + choice.randrange(150)]
        texts.append("".join(x if choice.random() > 0.02 else choice.choice("abé") for x in part))
    texts += [None, "", texts[0], "q" * 90]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    got = sorted(map(tuple, repeats.remove_repeats(frame, 20).collect()))
    want = list(_covered([(text or "").encode() for text in texts], 20))
    assert [(*row[1:4], bytes(row[4])) for row in got] == want


def test_copies_of_one_row_and_a_passage_in_many_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 50)
    choice = random.Random(8)
    some = lambda count: "".join(choice.choice("abcdefgh") for _ in range(count))
    passage, copied = some(33), some(90)
    texts = [some(choice.randrange(30)) + passage + some(choice.randrange(30)) for _ in range(400)] + [copied] * 1000
    ids = [*range(400), *[400] * 1000]
    frame = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string").repartition(4)
    got = sorted((row[0], *row[1:4], bytes(row[4])) for row in repeats.remove_repeats(frame, 20).collect())
    assert got == [(i, *row) for i, row in zip(ids, _covered([text.encode() for text in texts], 20))]


def test_repeated_lines_stay_in_the_last_document_only(spark):
    line = "A line of well over forty characters that repeats."
    texts = [f"own {i}\n  {line.upper() if i % 2 else line}\t" for i in range(6)] + ["short\nshort", None]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    rows = {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in got.collect()}
    assert rows == {
        **{i: (f"own {i}", 2, 1) for i in range(5)}, 5: (texts[5], 2, 0), 6: ("short\nshort", 2, 0), 7: ("", 1, 0)
    }


def test_simhash_groups_match_brute_force(spark, docs):
    rows = {row.doc_id: row for row in simhash.near_duplicate_groups(docs, max_bits=14).collect()}
    marks = np.array([rows[i].fingerprint for i in sorted(rows)]).view(np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks) <= 14
    label = np.arange(len(marks))
    for _ in label:
        label = np.where(near, label, len(marks)).min(axis=1)
    assert [rows[i].component_id for i in sorted(rows)] == label.tolist()


def test_near_duplicates_go_but_no_other_text_does(spark):
    texts = ["one two three four", "five six seven eight", "nine ten eleven twelve", "red green blue grey"]
    rows = [(1, texts[0]), (2, texts[0]), (3, texts[1]), (3, texts[1]), (3, texts[2]), (None, texts[3]), (None, texts[2])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    want = [(1, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3])]
    assert Counter(map(tuple, kept.collect())) == Counter(want)


def test_only_the_copied_text_under_a_shared_id_goes(spark):
    texts = ["one two three four", "five six seven eight", "nine ten eleven twelve"]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[1])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, texts[0]), (2, texts[1]), (None, texts[2])])


def test_packing_fills_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs, most=64).toPandas()
    assert rows.groupby("doc_id").length.sum().gt(0).all() and rows.doc_id.nunique() == docs.count()
    by_sequence = rows.sort_values("offset").groupby("sequence_id")
    assert by_sequence.length.sum().max() <= 64
    assert all((own.offset == own.length.cumsum() - own.length).all() for _, own in by_sequence)


def _fill(sizes, numbers):
    room = Counter()
    for size, number in zip(sizes, numbers, strict=True):
        room[number] += size
    return room


def test_crossover_saves_sequences_where_best_fit_wastes_room(monkeypatch):
    choice = random.Random(1)
    sizes = [choice.randrange(260, 400) for _ in range(900)]
    evolved = _fill(sizes, packing.evolve(sizes, [], 1000, 1))
    monkeypatch.setattr(packing, "GENERATIONS", 0)
    fitted = _fill(sizes, packing.evolve(sizes, [], 1000, 1))
    assert max(evolved.values()) <= 1000 and sum(evolved.values()) == sum(sizes)
    assert len(evolved) < len(fitted)


def test_packing_from_another_island_is_taken_up():
    choice = random.Random(0)
    sizes, best = [], []
    for number in range(60):
        a, b = sorted(choice.sample(range(150, 850), 2))
        sizes += [a, b - a, 1000 - b]
        best += [number] * 3
    assert len(_fill(sizes, packing.evolve(sizes, [], 1000, 1))) > 60
    assert len(_fill(sizes, packing.evolve(sizes, [best], 1000, 1))) == 60


def test_word_cache_encodes_like_the_tokenizer():
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*filter(None, ODD), "it's A1b2, déjà-vu!", "ΑΣ İx", "a<|endoftext|>b", "<|EndOfText|>", "ß\x1c a\x85b É"]
    for text in texts:
        want = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == want


@pytest.mark.parametrize("end", ["'", "\\", "’", "”", "»", "…"])
def test_known_word_before_a_symbol_and_marks_encodes_whole(end):
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = f"dogs{end} dogs{end}. dogs{end}, dogs. 7 7{end} 7{end}). 7."
    for word in text.split():  # one by one, so that each word's beginning is known before it
        want = words.tokenizer.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(word), "<u4").tolist() == want
    want = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode(text), "<u4").tolist() == want


def test_top_k_matches_brute_force(spark):
    points = np.random.default_rng(2).integers(-9, 9, (300, 5))
    points[50:90] = points[50]  # many equal scores
    rows = [(i, [x / 4 for x in point]) for i, point in enumerate(points.tolist())]
    frame = spark.createDataFrame([*rows, (900, None), (901, [None] * 5), (902, [float("nan")] * 5)], "vec_id bigint, v array<double>")
    frame = frame.select("vec_id", vector_search.quantised(F.col("v"), 4).alias("vector"))
    got = vector_search.top_k(frame.where("vec_id % 10 = 0"), frame, 4).toPandas()
    for query in range(0, 300, 10):
        scores = points @ points[query]
        want = sorted((-score, i) for i, score in enumerate(scores.tolist()) if i != query)[:4]
        own = got[got.query_id == query].sort_values("rank")
        assert list(zip(-own.score, own.vec_id)) == want


def test_edit_fingerprints_follow_edits(docs):
    rows = edit_fingerprint.with_edits(docs).toPandas().sort_values("doc_id")
    texts = [text or "" for _, text, *_ in made_up_texts()]
    for i, row in enumerate(rows.itertuples()):
        quarter = len(texts[i]) // 4
        edited = texts[i][: len(texts[i]) - quarter] + texts[(i + 1) % len(texts)][:quarter]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.edited_fingerprint == edit_fingerprint.fingerprints([edited])[0].tobytes().hex()
    assert rows.near_edited[:60].mean() > 0.6 > 0.3 > rows.near_next[:60].mean()


def test_walks_visit_every_character_alone_or_side_by_side(monkeypatch):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdé 日", k=size)) for size in [0, 1, 2, 5, 63, 700, 1024, 5000, *range(100, 180)]]
    marks = edit_fingerprint.fingerprints(texts)
    for alone in (0, 1000):
        monkeypatch.setattr(edit_fingerprint, "ALONE", alone)
        assert (edit_fingerprint.fingerprints(texts) == marks).all()
    # The walk by its definition: each step stays on a character or goes on to the next one.
    text, low = texts[6], (1 << 64) - 1
    at, step, slots = 0, 0, np.zeros(edit_fingerprint.SLOTS, np.uint8)
    mixed = [(ord(c) + 1) * 0xD6E8FEB86659FD93 & low for c in text + "\0" * edit_fingerprint.LOOK]
    mixed = [c ^ c >> 32 for c in mixed]
    while at < len(text):
        odd = int(edit_fingerprint._odds(step, 1)[0])
        gram = 0
        for c in mixed[at : at + edit_fingerprint.LOOK]:
            gram = gram * 0x100000001B3 + c & low
        slots[edit_fingerprint._records().get(step, [])] = (gram * odd & low) >> 56
        at += (mixed[at] * odd & low) >> 63
        step += 1
    assert (slots == marks[6]).all() and step > 1.5 * len(text)


@pytest.mark.parametrize("block", [4096, 3])
def test_similar_groups_lose_no_link_within_a_band(spark, monkeypatch, block):
    monkeypatch.setattr(edit_fingerprint, "BUCKET_ROWS", block)
    # Each fingerprint differs from the one before in 20 slots, so only neighbours in the chain are alike.
    chain = [np.zeros(edit_fingerprint.SLOTS, np.uint8)]
    for step in range(1, 6):
        chain.append(chain[-1].copy())
        chain[-1][20 * (step - 1) : 20 * step] = step
    order = [3, 0, 5, 1, 4, 2]
    frame = spark.createDataFrame([(order[i], mark.tobytes().hex()) for i, mark in enumerate(chain)]
                                  + [(9, (chain[0] + 77).tobytes().hex())], "doc_id long, fingerprint string")
    groups = {row.doc_id: row.group_id for row in edit_fingerprint.similar_groups(frame).collect()}
    assert groups == dict.fromkeys(range(6), 0) | {9: 9}


def test_similar_groups_join_equal_and_edited_texts(spark):
    text = " ".join(f"word{i}" for i in range(400))
    marks = edit_fingerprint.fingerprints([text, text, text.replace("word200", "other"), text[::-1]])
    frame = spark.createDataFrame([(i, row.tobytes().hex()) for i, row in enumerate(marks)], "doc_id bigint, fingerprint string")
    assert {row.doc_id: row.group_id for row in edit_fingerprint.similar_groups(frame).collect()} == {0: 0, 1: 0, 2: 0, 3: 3}


def test_language_and_quality_hold_out(spark, docs):
    named = language.with_language(docs, docs.where("doc_id < 30")).select("doc_id", "lang", "language.lang_pred").toPandas()
    known = named[named.lang.notna()]
    assert (known.lang_pred == known.lang).all()
    assert set(named.set_index("doc_id").lang_pred.loc[[60, 61, 62, 63]]) == {"und"}
    labels = docs.select("doc_id", (F.col("lang") == "en").cast("int").alias("label"))
    scored = quality.with_quality(docs, quality.learn(docs.where("doc_id < 40"), labels)).where("lang is not null").toPandas()
    assert ((scored.score > 0.5) == (scored.lang == "en")).all()


def test_likelihood_prefers_texts_like_the_corpus(spark, docs):
    model = lm_scoring.learn(docs)
    texts = [(0, made_up_texts()[0][1]), (1, "zq xv qqq jjj www kkk"), (2, None)]
    rows = lm_scoring.with_likelihood(spark.createDataFrame(texts, "doc_id bigint, text string"), model).collect()
    assert rows[0].likelihood.mean_log > rows[1].likelihood.mean_log
    assert (rows[2].likelihood.n_tokens, rows[2].likelihood.mean_log) == (0, None)


@pytest.mark.parametrize("known", [1 << 15, 30, 0])
def test_likelihood_of_every_word_depends_on_both_sides(spark, monkeypatch, known):
    monkeypatch.setattr(lm_scoring, "KNOWN", known)
    rng = np.random.default_rng(4)
    common = [f"w{i}" for i in range(30)]
    filler = [" ".join(rng.choice(common, 50)) for _ in range(40)]
    text = "w1 w2 quartz, w3 w4 w5 www-long-word basalt, another-long-word w6"
    swapped = text.replace("quartz,", "#").replace("basalt,", "quartz,").replace("#", "basalt,")
    corpus = spark.createDataFrame([(i, t) for i, t in enumerate([*filler, text, text])], "doc_id long, text string")
    model = lm_scoring.learn(corpus)
    # Made-up texts: as learned, with two rare words of one class in each other's place, and with a word never seen.
    texts = [text, swapped, text.replace("quartz,", "gneiss,"), None, text]
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "row long, text string, rest long")
    found = {r.row: r for r in lm_scoring.with_likelihood(frame, model).collect()}
    score = [found[i].likelihood.log_likelihood for i in range(5)]
    assert [(found[i].text, found[i].rest) for i in range(5)] == [(t, i) for i, t in enumerate(texts)]
    assert score[0] == score[4] > score[1] + 0.1 and score[0] > score[2] + 0.1 and score[3] == 0
    # The chances of all words of a class beside the same neighbours, one never seen included, add up to 1.
    cells = Counter()
    rows = [(w, n, b) for w, n, b in lm_scoring._vocabulary(corpus, model.classes).collect()]
    for word, n, beside in rows:
        own = word & lm_scoring.CLASSES - 1
        cells[own] += beside.get(36, 0) * model.seen[own, 36] + (n + 1) * model.spread[own, 36]
    assert all(abs(total + model.spread[own, 36] - 1) < 1e-9 for own, total in cells.items())


def test_raking_meets_every_margin(spark):
    cells = spark.createDataFrame(
        [(s, l, t, 10.0 + 7 * i) for i, (s, l, t) in enumerate((s, l, t) for s in "abc" for l in "xy" for t in "01")],
        "source string, lang string, topic string, tokens double",
    )
    targets = {name: mixing.tempered_targets(cells, name, 0.0) for name in mixing.MARGINS}
    rows = mixing.rake(cells, targets).toPandas()
    for name in mixing.MARGINS:
        shares = rows.groupby(name).weight.sum() / rows.weight.sum()
        assert np.allclose(shares, 1 / len(shares), atol=0.01)


def _cells(spark, shares):
    """Cells of three equal sources and two topics, with language x, y, ... holding the given shares."""
    rows = [(s, "xyzw"[i], t, int(n * 1000 * (1 + (s == "a") * (t == "0")))) for s in "abc" for i, n in enumerate(shares) for t in "01"]
    return spark.createDataFrame(rows, "source string, lang string, topic string, tokens bigint")


def test_drawn_shares_meet_every_target(spark):
    cells = _cells(spark, [60, 22, 18])
    targets = {name: mixing.tempered_targets(cells, name, 0.7) for name in mixing.MARGINS}
    targets["source"] = spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2)], "source string, target double")
    chances = mixing.draw_chances(mixing.rake(cells, targets), targets, 0.7)
    rows = chances.toPandas()
    assert rows.probability.max() == 1 and abs((rows.tokens * rows.probability).sum() / rows.tokens.sum() - 0.7) < 0.005
    shares = mixing.drawn_shares(chances, targets).toPandas()
    assert len(shares) == 8 and np.allclose(shares.drawn, shares.target, rtol=0.01)


def test_target_beyond_all_tokens_is_drawn_whole_and_told(spark):
    cells = _cells(spark, [90, 6, 3, 1])
    targets = {name: mixing.tempered_targets(cells, name, 0.7) for name in mixing.MARGINS}
    shares = mixing.drawn_shares(mixing.draw_chances(mixing.rake(cells, targets), targets, 0.7), targets).toPandas()
    lang = shares[shares.margin == "lang"].set_index("value")
    assert lang.whole.to_dict() == {"x": False, "y": True, "z": True, "w": True}
    assert np.allclose(lang.drawn[["y", "z", "w"]], [0.06 / 0.7, 0.03 / 0.7, 0.01 / 0.7], rtol=0.01)
    rest = shares[shares.margin != "lang"]
    assert np.allclose(rest.drawn, rest.target, rtol=0.01)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (
        repeats.remove_repeats(none), line_dedup.drop_repeated_lines(none), simhash.drop_near_duplicates(none),
        packing.pack_documents(none), edit_fingerprint.with_edits(none), mixing.mix(none),
        language.with_language(none, none), lm_scoring.with_likelihood(none, lm_scoring.learn(none)),
        quality.with_quality(none, quality.learn(none, none.select("doc_id", F.lit(1).alias("label")))),
    ):
        assert result.count() == 0
