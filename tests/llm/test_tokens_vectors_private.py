"""Token alignment, whitening and personal data, checked against brute force on small rows that the tests make up."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from synthgrid.llm import alignment, private_data, private_examples, whitening
from synthgrid.llm import jobs as text_jobs

TOKENIZERS = os.environ["TOKENIZER_DIR"]
A_PATH = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
B_PATH = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
TEXTS = [
    "The river walks over straßen, 12345 times!", "The river walks", None, "", " ", "\n\n  a\t b  ", "naïve café ﬁ ½ 日本語 🙂🙂",
    "a ▁ sign that a vocabulary writes for a space", "<|endoftext|> </s> <0x41> <unk>", "x" * 3000, "The river walks",
    "don't we'll  tab wide　end ", "\x00 odd \x7f",
]


def _pieces(text):
    """Tokens of both sides with their bytes, from the libraries' plain calls; none if a side changes the text."""
    from tokenizers import Tokenizer
    import sentencepiece

    a, b = Tokenizer.from_file(A_PATH), sentencepiece.SentencePieceProcessor(model_file=B_PATH)
    a.encode_special_tokens = True
    letters = alignment._byte_letters()
    ids = a.encode(" " + text, add_special_tokens=False).ids
    side_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in ids]
    side_b = [(i, bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    whole = (" " + text).encode()
    same = text and b"".join(t for _, t in side_a) == whole == b"".join(t for _, t in side_b)
    return (side_a, side_b) if same else ([], [])


def _ends(side):
    return np.cumsum([len(token) for _, token in side]).tolist()


def test_token_groups_and_counts_match_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").withColumn("links", F.lit(1)).repartition(3)
    groups = alignment.token_groups(docs, A_PATH, B_PATH)
    got = {r.doc_id: r for r in groups.collect()}
    counted = {r.doc_id: r for r in alignment.with_link_counts(groups).collect()}
    links, want = {}, {}
    for i, text in enumerate(TEXTS):
        a, b = _pieces(text or "")
        ends_a, ends_b = _ends(a), _ends(b)
        shared = sorted(set(ends_a) & set(ends_b))
        written, done = [], 0
        for end in shared:
            inside = lambda side, ends: ",".join(str(t) for (t, _), e in zip(side, ends) if done < e <= end)
            written.append(inside(a, ends_a) + "|" + inside(b, ends_b))
            done = end
        links[i] = [(a[ends_a.index(e)][0], b[ends_b.index(e)][0]) for e in shared]
        spans = lambda side, ends: [(e - len(t), e) for (_, t), e in zip(side, ends)]
        both = sum(x < v and u < y for x, y in spans(a, ends_a) for u, v in spans(b, ends_b)) if len(a) < 400 else None
        want[i] = (len(a), len(b), len(shared), both, ";".join(written))
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for i, (n_a, n_b, n_groups, both, written) in want.items():
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].groups) == (n_a, n_b, n_groups, written), TEXTS[i]
        assert both is None or got[i].n_overlaps == both
        assert counted[i].n_links == len(links[i])
        assert counted[i].count_sum == sum(counts[pair] for pair in links[i])
        assert counted[i].n_best == sum(counts[pair] == best[pair[1]] for pair in links[i])
    assert not got[2].n_a and not got[7].n_a and got[6].n_a


def test_alignment_of_no_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.with_link_counts(alignment.token_groups(none, A_PATH, B_PATH)).collect() == []
    blank = spark.createDataFrame([(1, None), (None, "")], "doc_id bigint, text string")
    rows = alignment.with_link_counts(alignment.token_groups(blank, A_PATH, B_PATH)).collect()
    assert [(r.n_a, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows] == [(0, 0, 0, 0, "")] * 2


def test_both_byte_level_encoders_agree():
    from tokenizers import Tokenizer

    choice = random.Random(4)
    plain = Tokenizer.from_file(A_PATH)
    plain.encode_special_tokens = True
    texts = ["".join(chr(choice.choice([32, 32, 10, 9, 39, 160, 0x2028, choice.randrange(33, 0xD800), choice.randrange(33, 500)]))
                     for _ in range(60)) for _ in range(3000)]
    fast = alignment.byte_level(A_PATH).encode(texts)
    assert fast == [e.ids for e in plain.encode_batch([" " + t for t in texts], add_special_tokens=False)]


def made_up_vectors(count=400, size=6):
    chance = np.random.default_rng(2)
    rows = (chance.normal(size=(count, size)) @ np.diag([3, 2, 2, 1, 0.5, 0.1]) @ chance.normal(size=(size, size)) / 4).tolist()
    odd = [None, [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], []]
    return rows + rows[:50] * 3 + odd


def test_whitening_matches_a_dense_solution(spark):
    vectors = made_up_vectors()
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, vector int")
    rows = whitening.whitened_embeddings(frame.repartition(5)).collect()
    kept = {i: np.floor(np.array(v) * 256).astype(int) for i, v in enumerate(vectors[:-6])}
    distinct = np.unique(np.stack(list(kept.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    matrix = centred.T @ centred / n
    values, basis = np.linalg.eigh(matrix)
    values, basis = values[::-1], basis[:, ::-1]
    assert {r.vec_id for r in rows} == set(kept) and len(rows) == 4 * len(kept)
    signs = {}
    for r in rows:
        apart = sum((n * int(x) - int(s)) ** 2 for x, s in zip(kept[r.vec_id], sums))
        assert (r.n, r.deviation) == (n, apart)
        k = r.component - 1
        want = (kept[r.vec_id] - sums / n) @ basis[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(want) * np.sign(r.whitened))
        assert abs(sign * r.whitened - want) < 1e-8
        assert abs(r.explained / (values[k] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 1], [4, 4 - 1e-9, 3, 3], [7, 0, 0, 0], [2, 1, 1e-7, 1e-8], [1] * 12])
def test_sliced_spectrum_of_close_and_equal_eigenvalues(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    want = [v for v in values[:4] if v > 0]
    assert np.allclose(found, want, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10)


def test_counts_of_eigenvalues_match_the_spectrum():
    chance = np.random.default_rng(8)
    for size in (1, 2, 5, 30):
        matrix = chance.normal(size=(size, size))
        matrix = matrix + matrix.T
        values = np.linalg.eigvalsh(matrix)
        for shift in [*chance.normal(size=20) * 3, 0.0]:
            assert whitening.eigenvalues_above(matrix, shift) == (values > shift).sum()


def test_whitening_of_little_data(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whitened_embeddings(spark.createDataFrame(rows, schema)).collect() == []
    pair = whitening.whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0]), (2, [0.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in pair) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_large_deviations_are_exact():
    rows, sums = np.array([[2**31 - 1, 5], [3, -4]]), np.array([10**15, 7])
    want = [sum((10**9 * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in rows]
    assert whitening.deviations(rows, 10**9, sums).tolist() == want


# Personal data: all addresses and numbers are made up for the tests.

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def _plain_spans(text):
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in match[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and private_data.passes_luhn(digits)
                    or kind == 3 and 10 <= len(digits) <= 15):
                yield match.start(), kind, match.end()


def test_usual_forms_match_plain_patterns():
    choice = random.Random(1)
    parts = ["1", "2", "0", ".", ".", "-", " ", "@", "a", "+", "(", "1.2.3.4", "55555", "é", "a.b", "4111111111111111"]
    found = 0
    for _ in range(20_000):
        text = "".join(choice.choice(parts) for _ in range(choice.randrange(40)))
        want = sorted(_plain_spans(text))
        found += len(want)
        assert private_data.pattern_spans(text) == want, text
    assert found > 10_000


def test_long_texts_without_matches_take_no_square_time():
    for text in ("a" * 10**6 + "@", "1" * 10**6, "+1" + " " * 10**6, "1." * 10**6, "@" * 10**5):
        private_data.pattern_spans(text)


@pytest.fixture(scope="module")
def field(spark):
    return private_data.learn(private_examples.labelled_examples(spark))


def test_field_tells_held_out_sentences(spark, field):
    rows = private_examples.example_rows(copies=4, seed=77)
    data = [(i, text) for i, (text, _) in enumerate(rows)]
    hits = wrong = missed = 0
    import pyarrow as pa
    from synthgrid.llm.blocks import text_blocks
    (_, _, raw, bounds), = text_blocks(pa.array([t for _, t in data]), 1 << 40)
    got = {i: set() for i, _ in data}
    for owner, start, kind, end in private_data._added(field, raw, bounds):
        part = raw[bounds[owner] : bounds[owner + 1]].tobytes()
        got[owner].add((private_data.KINDS[kind], len(part[:start].decode()), len(part[:end].decode())))
    for i, (_, spans) in enumerate(rows):
        hits += len(got[i] & set(spans))
        wrong += len(got[i] - set(spans))
        missed += len(set(spans) - got[i])
    assert hits > 20 * (wrong + missed)


def test_private_spans_of_whole_texts(spark, field):
    texts = ["é call (017) 555-7713 now", "write to ann at example dot com today", "ann.b@example.com and +1 (017) 555-7713", None, "",
             "version 2.0 of 2024-05-06 costs 1,200.50", "token = \"9b0b3c6a43eb78aa99cbd7049c572391524f37a8\"", "we met at home. At noon."]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, line string")
    rows = private_data.with_private_spans(frame, field).orderBy("doc_id").select(
        "line", private_data.written(F.col("private.usual")).alias("usual"),
        private_data.written(F.col("private.added")).alias("added")).collect()
    assert [(r.usual, r.added) for r in rows] == [
        ("", "phone:7:21"), ("", "email:9:31"), ("email:0:17,phone:22:39", ""), *[("", "")] * 5]
    assert private_data.with_private_spans(frame.limit(0), field).collect() == []


def test_spans_are_ordered_by_start_and_kind(spark):
    spans = spark.sql("select array(struct(10L start, 3 kind, 12L end), struct(9L start, 1 kind, 10L end), struct(10L start, 0 kind, 11L end)) s")
    assert spans.select(private_data.written(F.col("s"))).first()[0] == "ip:9:10,email:10:11,phone:10:12"
    assert hashlib.sha256(b"").hexdigest() == spans.select(F.sha2(private_data.written(F.filter("s", lambda s: F.lit(False))), 256)).first()[0]


def test_spans_are_counted_by_kind(spark, scratch):
    # Made-up addresses and numbers.
    texts = ["a@example.com b@example.com", "10.0.0.1 10.0.0.2 10.0.0.3 c@example.com", "4111 1111 1111 1111 and 10.0.0.1", None,
             "+44 20 7946 0958 or +44 20 7946 0959", "0" * 5_000 + "1.2.3.4"]
    folder = os.path.join(scratch, "private")
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    rows = text_jobs.private_data_job(spark, folder).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [
        (2, 0, 0, 0), (1, 3, 0, 0), (0, 1, 1, 0), (0, 0, 0, 0), (0, 0, 0, 2), (0, 1, 0, 0)]
