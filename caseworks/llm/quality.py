"""Text quality by weak supervision: rules vote, and their agreement decides.

Each rule looks at one property of a text and votes good, bad or abstains. No
rule is trusted as such: expectation-maximisation over the votes of all texts
estimates how often each rule votes each way on good and on bad texts, and
those rates give every text a probability of being good.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseworks.llm.columns import append_columns

SIGNALS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
RULES = ("symbols", "runs of marks", "repeated passages", "echoed words", "capitals", "word length", "sentence ends")
WINDOW = 8

_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))
_SYMBOLS = b"#*$%&|<>"
_MARKS = re.compile(rb"[!-/:-@[-`{-~]{2,}|(?<= )[!-/:-@[-`{-~](?=\s)")
_SENTENCE_END = re.compile(rb"[.!?][\"')\]]*(?:[ \t-\r]|$)")


def repeated_words(words: list[bytes]) -> int:
    """Words inside 8-word windows that occur twice or more in the text."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        windows = (windows ^ (windows >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def _vote(value: float, good: float, bad: float) -> str:
    """``g`` up to ``good``, ``b`` from ``bad`` on, ``-`` between."""
    return "g" if value <= good else "b" if value >= bad else "-"


def signals_and_votes(text: bytes | None) -> tuple:
    """The numbers of ``SIGNALS`` and one vote for each of ``RULES``."""
    text = text or b""
    words = text.split()
    n = len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    joined = b"".join(words)
    chars = len(joined.decode())
    repeats = repeated_words(words)
    if not n:
        return 0, 0, symbols, 0, 0, "-" * len(RULES)
    capitals = len(joined) - len(joined.translate(None, _CAPITALS))
    letters = capitals + len(joined) - len(joined.translate(None, _SMALL))
    ends = len(_SENTENCE_END.findall(text)) / n
    echoes = sum(map(bytes.__eq__, words, words[1:])) / n
    votes = (
        _vote(symbols / n, 0.02, 0.1),
        _vote(len(_MARKS.findall(text)) / n, 0.05, 0.15),
        _vote(repeats / n, 0.1, 0.3),
        _vote(echoes, 0.03, 0.2),
        _vote(capitals / letters, 0.12, 0.4) if letters >= 20 else "-",
        _vote(abs(chars / n - 5.5), 2, 4),
        _vote(abs(ends - 0.2), 0.19, 0.4) if n >= 40 else "-",
    )
    return n, chars, symbols, repeated_lines, repeats, "".join(votes)


def rate_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``SIGNALS`` and ``votes``. Null texts have no words, and every rule
    abstains on them."""
    return append_columns(docs, text, f"{SIGNALS}, votes string", lambda: lambda rows: list(map(signals_and_votes, rows)))


def posteriors(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The probability of being good for each pattern of votes.

    ``patterns`` counts the texts with each pattern; there are at most three to
    the number of rules. An abstention says nothing either way. The first guess
    is that a tenth of the texts are bad, and that rules vote bad on one good
    text in fifty and on four bad ones in ten. The guess keeps the weight of a
    hundredth of the texts, at least of ten, so that the two classes keep their
    meaning where all texts are alike.
    """
    if not patterns:
        return {}
    kinds = list(patterns)
    weight = np.array([patterns[kind] for kind in kinds], float)
    bad = np.array([[vote == "b" for vote in kind] for kind in kinds], float)
    good = np.array([[vote == "g" for vote in kind] for kind in kinds], float)
    guess = np.array([[0.02], [0.4]]) * np.ones(len(kinds[0]))
    trust = max(10.0, weight.sum() / 100)
    rates, share = guess, np.array([0.9, 0.1])
    for _ in range(rounds):
        log = np.log(share) + bad @ np.log(rates).T + good @ np.log1p(-rates).T
        p_good = 1 / (1 + np.exp(np.clip(log[:, 1] - log[:, 0], -500, 500)))
        belongs = weight * np.stack([p_good, 1 - p_good])
        rates = (belongs @ bad + trust * guess) / (belongs @ (bad + good) + trust)
        share = (belongs.sum(1) + trust * np.array([0.9, 0.1])) / (weight.sum() + trust)
    return dict(zip(kinds, p_good.tolist()))


def judge(rated: DataFrame, statistics: DataFrame | None = None) -> DataFrame:
    """Adds ``p_good``, ``base_failed`` and ``kept`` to rated texts.

    The rules' accuracies come from the votes in ``statistics``, by default
    those of ``rated``. Texts with fewer than 20 words, or with more than three
    tenths of them in repeated passages, fail whatever the rules say.
    """
    counts = (statistics if statistics is not None else rated).groupBy("votes").count()
    found = posteriors({row["votes"]: row["count"] for row in counts.collect()})
    if found:
        table = F.create_map(*chain.from_iterable((F.lit(kind), F.lit(p)) for kind, p in found.items()))
        rated = rated.withColumn("p_good", F.element_at(table, F.col("votes")))
    else:
        rated = rated.withColumn("p_good", F.lit(None).cast("double"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rated.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("p_good") >= 0.5))
