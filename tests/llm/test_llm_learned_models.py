"""Models learned from a corpus give what plain ones, text by text, give."""

import math
import random
from collections import Counter

import pytest

from caseworks.llm import languages, quality
from caseworks.llm.shipping import ship_package


def _estimated(votes, rounds=200):
    """Expectation-maximisation over single texts, in plain probabilities."""
    rules, trust = range(len(votes[0])), max(10, len(votes) / 100)
    prior, guess = {"good": 0.9, "bad": 0.1}, {"good": 0.02, "bad": 0.4}
    share, rate = dict(prior), {c: [guess[c] for _ in rules] for c in prior}
    for _ in range(rounds):
        chances = []
        for text in votes:
            fit = {c: share[c] * math.prod({"b": rate[c][r], "g": 1 - rate[c][r], "-": 1}[text[r]] for r in rules) for c in prior}
            chances.append({c: fit[c] / sum(fit.values()) for c in prior})
        for c in prior:
            share[c] = (sum(p[c] for p in chances) + trust * prior[c]) / (len(votes) + trust)
            for r in rules:
                voted = [(p[c], text[r] == "b") for p, text in zip(chances, votes) if text[r] != "-"]
                rate[c][r] = (sum(p for p, bad in voted if bad) + trust * guess[c]) / (sum(p for p, _ in voted) + trust)
    return [p["good"] for p in chances]


def _votes(rng, texts, bad_share):
    """Made-up votes: each rule is right more often than not, and some abstain."""
    rows = []
    for _ in range(texts):
        chance = 0.6 if rng.random() < bad_share else 0.05
        rows.append("".join(rng.choices("bg-", [chance, 0.9 - chance, 0.1])[0] for _ in quality.RULES))
    return rows


@pytest.mark.parametrize("texts, bad_share", [(1, 0), (60, 0.3), (300, 0), (300, 0.5)])
def test_rule_accuracies_match_a_plain_estimate(texts, bad_share):
    votes = _votes(random.Random(texts), texts, bad_share)
    found = quality.posteriors(Counter(votes))
    assert [found[text] for text in votes] == pytest.approx(_estimated(votes), abs=1e-9)


def test_verdicts_follow_the_estimate(spark):
    votes = _votes(random.Random(7), 200, 0.4) + ["-" * len(quality.RULES)]
    sizes = [(19, 0), (20, 0), (20, 6), (20, 7), (500, 0)]
    rows = [(i, text, *sizes[i % len(sizes)]) for i, text in enumerate(votes)]
    judged = quality.judge(spark.createDataFrame(rows, "id int, votes string, n_words long, n_repeat_words long"))
    found = {r["id"]: (r["base_failed"], r["kept"]) for r in judged.collect()}
    chances = _estimated(votes)
    failed = {i: n < 20 or repeats / n > 0.3 for i, _, n, repeats in rows}
    assert found == {i: (failed[i], not failed[i] and chances[i] >= 0.5) for i in failed}
    assert len({kept for _, kept in found.values()}) == 2


def test_languages_match_sets_of_ngrams(spark):
    """Made-up languages that share words. Filters may err a little, sets don't."""
    ship_package(spark)
    rng = random.Random(5)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(2, 7)))
    shared = [word("aeiost") for _ in range(30)]
    words = {name: shared + [word(letters) for _ in range(60)] for name, letters in [("one", "abcdeéf"), ("two", "aeghißj"), ("six", "aeklмnо")]}
    text = lambda name: " ".join(rng.choices(words[name], k=40)).capitalize()
    known = [(text(name), name) for name in words for _ in range(12)]
    new = [text(name) for name in words for _ in range(15)] + ["a", "Zzz qqq!", shared[0]]

    def windows(value):
        data = f" {value.lower()}  ".encode()
        return [data[i : i + 4] for i in range(len(data) - 3)]

    grams = {name: {w for value, lang in known if lang == name for w in windows(value)} for name in words}
    model = languages.train(spark.createDataFrame(known, "text string, lang string"))
    found = languages.identify(spark.createDataFrame(list(enumerate(new)), "id int, text string"), model).orderBy("id").collect()
    for row in found:
        shares = {name: sum(w in grams[name] for w in windows(row["text"])) / len(windows(row["text"])) for name in grams}
        assert row["score"] == pytest.approx(max(shares.values()), abs=0.02)
        assert shares[row["lang_pred"]] >= max(shares.values()) - 0.02
    assert [r["lang_pred"] for r in found[:45]] == [name for name in words for _ in range(15)]
