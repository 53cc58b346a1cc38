"""Groups of near copies: their links, and how much work they make."""

import random

import pytest

from caseworks.llm import shingle_join
from caseworks.session import run_dir

TEXT = [f"w{i}" for i in range(300)]


def _near_copies(count):
    """Copies of one made-up text with a few words changed; most pairs are about as similar as they must be."""
    rng = random.Random(count)
    rows = []
    for i in range(count):
        words = list(TEXT)
        for at in rng.sample(range(5, 295), rng.randint(1, 6)):
            words[at] = f"x{i}-{at}"
        rows.append((i, " ".join(words)))
    return rows


def _components(rows):
    sets = {i: {tuple(words[k : k + 5]) for k in range(len(words) - 4)} for i, words in ((i, text.split()) for i, text in rows)}
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                x, y = sorted((root(i), root(j)))
                least[y] = x
    return {i: root(i) for i in sets}


@pytest.fixture
def compared(spark, monkeypatch):
    run_dir(spark, "tests")
    pairs, verify = [], shingle_join._verified

    def count(frame, *args):
        pairs.append(frame.count())
        return verify(frame, *args)

    monkeypatch.setattr(shingle_join, "_verified", count)
    return pairs


def test_pairs_grow_in_proportion_to_a_group(spark, compared):
    made = []
    for size in (100, 400):
        rows = _near_copies(size)
        compared.clear()
        got = {r.doc_id: r.component_id for r in shingle_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got == _components(rows)
        made.append(sum(compared))
    assert made[1] <= 6 * made[0]
