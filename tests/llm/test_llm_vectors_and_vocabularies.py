"""Whitening and token alignment against direct computations."""

import math
import os
import tempfile
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest

from caseworks.llm import token_alignment, whitening
from caseworks.llm.jobs import BYTE_VOCABULARY, PIECE_MODEL, vocabulary
from caseworks.session import run_dir


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    run_dir(spark, "tests")


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string, `a.b` int")


def _table(count, size, seed=5):
    random = np.random.default_rng(seed)
    mixed = random.normal(size=(count, size)) @ random.normal(size=(size, size)) + 3
    return [(i, [float(c) for c in row], "x", 1) for i, row in enumerate(mixed.astype(np.float32))]


def test_whitening_equals_a_direct_computation(spark):
    rows = _table(400, 6)
    odd = [(None, rows[0][1], None, None), (7, rows[7][1], "x", 1), (900, None, "x", 1), (901, [], "x", 1), (902, [1.0, 2.0], "x", 1)]
    odd += [(903, [math.nan] + [1.0] * 5, "x", 1), (904, [math.inf] + [1.0] * 5, "x", 1), (905, [None] + [1.0] * 5, "x", 1)]
    frame = _vectors(spark, rows + odd).repartition(5)
    model = whitening.fit(frame, components=4)
    got = whitening.whiten(frame, model).collect()
    used = rows + odd[:2]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in row[1]] for row in used], object)
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.astype(float).T, bias=True))
    want = (x - sums / n).astype(float) @ directions[:, ::-1] / np.sqrt(values[::-1])
    deviation = ((n * x - sums) ** 2).sum(1)
    assert len(got) == 4 * len(used) and {r.vec_id for r in got} == {row[0] for row in used}
    assert {r.n for r in got} == {n} and {r.identity_error for r in got} == {model.identity_error} and model.identity_error < 1e-9
    signs = defaultdict(set)
    for r in got:
        if r.vec_id not in (None, 0, 7):
            expected = want[r.vec_id, r.component - 1]
            assert abs(abs(r.whitened) - abs(expected)) < 1e-6 and r.deviation == deviation[r.vec_id]
            assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
            signs[r.component].add(np.sign(r.whitened * expected))
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_without_variance_or_vectors(spark):
    frame = _vectors(spark, [(i, [float(i), 2.0 * i, 5.0], "x", 1) for i in range(9)])
    rows = whitening.whiten(frame, whitening.fit(frame)).collect()
    assert [r.whitened is None for r in sorted(rows, key=lambda r: (r.component, r.vec_id))] == [False] * 9 + [True] * 18
    one = _vectors(spark, [(1, [0.5, 0.25], "x", 1)])
    assert [(r.deviation, r.whitened, r.explained) for r in whitening.whiten(one, whitening.fit(one)).collect()] == [(0, None, 0.0)] * 2
    empty = one.limit(0)
    assert whitening.fit(empty) is None and whitening.whiten(empty, None).count() == 0


def test_whitening_of_huge_entries(spark):
    """Whole numbers beyond 64 bits: distances that no long holds are null."""
    frame = _vectors(spark, [(i, [2.0**70 * (i - 1), 2.0 * i], "x", 1) for i in range(3)])
    got = whitening.whiten(frame, whitening.fit(frame)).where("component = 1").orderBy("vec_id").collect()
    assert [r.deviation for r in got] == [None, 0, None]
    assert [abs(r.whitened) > 1.2 for r in got] == [True, False, True]


TEXTS = [
    "The clerk's files,  and 1234 more.", "the clerk's files", "Straße\n\n  größer 漢字 😀", "a▁b", "", None, " ", "x ", "\n", "<|endoftext|> <s>",
    "the clerk's files", "----====" * 40, "tab\t\tend \r\n;\r", "a" * 500, "é　 \x1c z",
]


def _aligned(texts):
    """Every text encoded whole, its common cuts found byte by byte."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_buffer(vocabulary(BYTE_VOCABULARY))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=vocabulary(PIECE_MODEL))
    out = []
    for text in texts:
        groups = []
        if text:
            full = " " + text
            found = a.encode(full, add_special_tokens=False)
            starts = np.cumsum([0, *[len(c.encode()) for c in full]])
            ends_a, seen = [], 0
            for i in found.ids:  # a token's letters stand for one byte each
                seen += len(a.id_to_token(i))
                ends_a.append(seen)
            pieces = [b"?" if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b.encode(text)]
            ends_b = np.cumsum([len(p) for p in pieces]).tolist()
            if b.decode(b.encode(text)) == text and "▁" not in text and ends_b[-1] == starts[-1]:
                ids, last = b.encode(text), 0
                for end in sorted({*ends_a} & {*ends_b}):
                    groups.append(([i for i, e in zip(found.ids, ends_a) if last < e <= end], [i for i, e in zip(ids, ends_b) if last < e <= end]))
                    last = end
        out.append(groups)
    return out


def test_alignment_equals_a_byte_by_byte_one(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "x", "x")], "doc_id long, text string, pairs string")
    groups = _aligned([*TEXTS, "x"])
    linked = [{(x, y) for a, b in doc for x in a for y in b} for doc in groups]
    counts = Counter(pair for doc in linked for pair in doc)
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    want = {}
    for i, doc in zip([*range(len(TEXTS)), None], groups):
        links = [counts[x, y] == most[x] for a, b in doc for x in a for y in b]
        told = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in doc)
        total = sum(counts[x, y] for a, b in doc for x in a for y in b)
        want[i] = (
            sum(len(a) for a, _ in doc), sum(len(b) for _, b in doc), len(doc), len(links), sum(links), total, told and sha256(told.encode()).hexdigest(),
        )
    folder = tempfile.mkdtemp(prefix="alignment-")
    args = vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_MODEL)
    got = {r[0]: tuple(r[1:]) for r in token_alignment.align_tokens(docs.repartition(3), *args, f"{folder}/a").collect()}
    assert got == want
    assert token_alignment.align_tokens(docs.limit(0), *args, f"{folder}/b").count() == 0


def test_chunks_give_the_tokens_of_whole_texts():
    """Texts of random marks, spaces and letters, made up for this test."""
    random = np.random.default_rng(3)
    letters = list("ab c  \n\n\t\r.,'s0129é 漢\x1c<>😀 　 =-ß")
    texts = ["".join(random.choice(letters, random.integers(1, 40))) for _ in range(1500)]
    one = token_alignment.Aligner(vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_MODEL))
    got = [row[:3] for row in one.align(text.encode() for text in texts)]
    assert got == [(sum(len(a) for a, _ in doc), sum(len(b) for _, b in doc), len(doc)) for doc in _aligned(texts)]
