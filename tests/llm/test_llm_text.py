"""Text operators against brute force, library results and exact round trips."""

import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseworks.llm import byte_pairs, jobs, languages, licences, packing, quality, shingle_join, token_counts
from caseworks.llm.shipping import ship_package

# Made-up texts: nulls, white space only, one word, repeats and odd characters.
ODD = [None, "", " \n\t ", "word", "a b c", "İstanbul ΣΑΣ. it's <|endoftext|> 'S", "x" * 5000, "é, ½ 日本 😀\x1c\x00 . , ..", "tick tock " * 400]


@pytest.fixture(scope="module")
def shipped(spark):
    ship_package(spark)
    return spark


def frame(spark, texts, **more):
    """Documents with an extra column whose name an operator also uses."""
    rows = [(i, text, "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, content string")


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def sentence(rng, words):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()) + str(rng.randrange(90)) for _ in range(words))


def test_similar_texts_match_brute_force(shipped):
    rng = random.Random(4)
    texts = list(ODD)
    for _ in range(12):
        base = sentence(rng, rng.choice([4, 8, 60, 200])).split()
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else "\n".join(copy))
    texts += texts[10:14]
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    expected = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    expected[i] = expected[j] = min(expected[i], expected[j])
    rows = shingle_join.link_similar(frame(shipped, texts)).collect()
    assert sorted(map(tuple, rows)) == [(i, len(sets[i]), expected[i]) for i in range(len(texts))]


def test_similarity_of_an_empty_table(shipped):
    assert shingle_join.link_similar(frame(shipped, [])).collect() == []


def test_byte_pairs_match_the_library_and_decode(shipped):
    tiktoken = pytest.importorskip("tiktoken")
    definition = vocabulary("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, definition.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {row["doc_id"]: row for row in byte_pairs.round_trips(frame(shipped, ODD), definition).collect()}
    encoded = {row["doc_id"]: row["ids"] for row in byte_pairs.encode_documents(frame(shipped, ODD), definition).collect()}
    for i, text in enumerate(ODD):
        ids = np.array(library.encode_ordinary(text or ""), "<u4").tobytes()
        assert bytes(encoded[i]) == ids
        assert rows[i]["n_tokens"] == len(ids) // 4
        assert rows[i]["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_appends_and_edits_give_what_encoding_anew_gives():
    definition = vocabulary("byte_bpe_50k.tiktoken")
    pairs = byte_pairs.BytePairs({base64.b64decode(a): int(b) for a, b in map(bytes.split, definition.splitlines())})
    rng = random.Random(2)
    data = sentence(rng, 40).encode()
    last = pairs.last_tokens(data)
    assert pairs.last_tokens(data, pairs.last_tokens(data[:77])) == last
    for _ in range(40):
        start = rng.randrange(len(data))
        stop = min(len(data), start + rng.randrange(12))
        new = bytes(rng.choices(b"the cat", k=rng.randrange(8)))
        assert pairs.after_edit(data, last, start, stop, new) == pairs.last_tokens(data[:start] + new + data[stop:])


def test_packing_loses_nothing(shipped):
    from tokenizers import Tokenizer

    definition = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_buffer(definition)
    rng = random.Random(3)
    texts = ODD + [". ".join(sentence(rng, 12) for _ in range(rng.randrange(1, 90))) for _ in range(40)]
    rows = packing.pack(frame(shipped, texts), definition, 2).collect()
    for i, text in enumerate(texts):
        pieces = sorted((row["start"], bytes(row["ids"])) for row in rows if row["doc_id"] == i)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(piece for _, piece in pieces), "<u4").tolist() == ids
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(length for _, length in pieces[:i]) for i in range(len(pieces))]
        assert sum(length for _, length in pieces) <= packing.SEQUENCE
    assert packing.pack(frame(shipped, []), definition, 2).collect() == []


def test_cuts_cost_as_little_as_any():
    rng = np.random.default_rng(5)
    for _ in range(100):
        ends = np.unique(rng.integers(1, 250, 9))
        places, penalties = packing.boundaries(ends, np.unique(rng.integers(1, ends[-1] + 1, 25)), 32)
        price = dict(zip(places.tolist(), penalties.tolist()))
        least = {0: 0}
        for j in places.tolist()[1:]:
            least[j] = price[j] + min(least[i] + 32 - (j - i) for i in least if j - i <= 32)
        cuts = [0, *packing.best_cuts(places, penalties, 32)]
        assert cuts[-1] == ends[-1]
        assert sum(32 - (b - a) + price[b] for a, b in zip(cuts, cuts[1:])) == least[cuts[-1]]


def test_quality_counts(shipped):
    text = "one two three four five six seven eight nine " * 2 + "\nsame line\nsame line\n\n # é*"
    row = quality.rate_texts(frame(shipped, [text])).first()
    words = text.split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}
    assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
    assert (row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (2, 1, len(repeated))


def test_rules_agree_on_bad_texts(shipped, root):
    docs = shipped.read.parquet(f"{root}/sf0.01/documents.parquet")
    labels = shipped.read.parquet(f"{root}/sf0.01/labels.parquet")
    judged = quality.judge(quality.rate_texts(docs.select("doc_id", "text"))).where("NOT base_failed").join(labels, "doc_id")
    right, total = judged.agg(F.sum((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total


def test_quality_of_odd_and_no_texts(shipped):
    rows = quality.judge(quality.rate_texts(frame(shipped, ODD))).collect()
    assert len(rows) == len(ODD) and not any(row["kept"] for row in rows)
    assert quality.judge(quality.rate_texts(frame(shipped, []))).collect() == []


def test_token_counts_come_from_the_cache(shipped, tmp_path):
    from tokenizers import Tokenizer

    definition = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_buffer(definition)
    cache = str(tmp_path / "cache")
    texts = ODD + ["word", "a  b\nc "]
    for _ in range(2):
        rows = token_counts.count_tokens(frame(shipped, texts), definition, cache, limit=3).collect()
        expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
        assert sorted(map(tuple, rows)) == [(*row, row[2] > 3) for row in expected]
    stored = shipped.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count() == len(ODD) - 2


def test_languages_of_held_out_texts(shipped, root):
    docs = shipped.read.parquet(f"{root}/sf0.01/documents.parquet").withColumn("held_out", languages.held_out(F.col("doc_id")))
    found = languages.identify(docs.where("held_out"), languages.train(docs.where("NOT held_out")))
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert total and right >= 0.97 * total


def test_texts_without_letters_have_no_language(shipped):
    trained = languages.train(shipped.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr")], "text string, lang string"))
    rows = languages.identify(frame(shipped, [None, "", "12 + 3", "the dog"]), trained).orderBy("doc_id").collect()
    assert [row["lang_pred"] for row in rows] == ["und", "und", "und", "en"]
    untrained = languages.train(shipped.createDataFrame([], "text string, lang string"))
    assert languages.identify(frame(shipped, ["the"]), untrained).first()["lang_pred"] == "und"


def test_filter_names_every_language_of_an_ngram():
    rng = np.random.default_rng(1)
    grams = {name: rng.integers(0, 2**32, 3000, dtype=np.uint64).astype(np.uint32) for name in ("aa", "bb", "cc")}
    grams["cc"][:100] = grams["aa"][:100]
    found = languages.LanguageFilter.of(grams)
    assert (found.containing(grams["aa"]) & np.uint64(1)).all()
    assert (found.containing(grams["aa"][:100]) & np.uint64(4)).all()
    assert (found.containing(grams["bb"]) & np.uint64(1)).mean() < 0.05


def test_more_than_64_languages_are_told_apart(shipped):
    # Made-up languages, each with words of its own.
    texts = [" ".join(f"{chr(97 + i // 10)}{chr(107 + i % 10)}{x}{y}" for x in "aeiou" for y in "lmnr") for i in range(130)]
    names = [f"l{i:03}" for i in range(130)]
    trained = languages.train(shipped.createDataFrame(list(zip(texts, names)), "text string, lang string"))
    rows = languages.identify(frame(shipped, texts), trained).orderBy("doc_id").collect()
    assert [row["lang_pred"] for row in rows] == names


@pytest.fixture(scope="module")
def licence_model(shipped):
    return licences.LicenceModel(shipped)


def test_licence_notices_are_found_and_named(shipped, licence_model):
    # Made-up documents around common notices.
    texts = [
        None, "", "Nothing here.\nReleased under the MIT License.\nMore.", "We met. This file is licensed under the Apache License, version 2.0. Then we left.",
        "Her driving license was renewed.", "ALL RIGHTS RESERVED.", "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.",
    ]
    rows = licences.scan(frame(shipped, texts), licence_model).where("confirmed").collect()
    assert sorted((row["doc_id"], row["paragraph"], row["family"]) for row in rows) == [
        (2, 1, "mit"), (3, 0, "apache"), (5, 0, "proprietary"), (6, 0, "cc-by-nc"), (6, 1, "cc-by"),
    ]


def test_licence_job_returns_unconfirmed_and_unknown_notices(shipped, licence_model, tmp_path):
    # Made-up documents.
    docs = frame(shipped, ["Available under the MIT license.", "Released under the MIT License."])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.licence_notices(shipped, str(tmp_path)).collect()
    assert sorted((row["doc_id"], row["family"], row["confirmed"]) for row in rows) == [(0, "mit", False), (1, "mit", True)]
    assert all(0 < row["probability"] <= 1 and 0 < row["template_share"] <= 1 for row in rows)
    strict = licences.scan(docs, licence_model, min_probability=1.0).collect()
    assert sorted((row["doc_id"], row["family"], row["confirmed"]) for row in strict) == [(0, "unknown", False), (1, "unknown", False)]


def test_licences_outside_the_families_are_unknown(shipped, licence_model):
    # Made-up documents; no training notice names the last two licences.
    notices = [
        "Licensed under the Eclipse Public License 2.0.", "Distributed under the Boost Software License, Version 1.0.", "Licensed under the Artistic License 2.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "This is free and unencumbered software released into the public domain.", "Licensed under the Foxglove Public License 1.1.", "Released under the Harbour Software License, Version 3.0.",
    ]
    plain = [
        "Her driving licence was renewed in spring.", "The shop lost its license to sell fireworks.", "A fishing license costs ten euros.", "He was released under strict conditions.",
        "The software was distributed to all the schools.", "Permission to enter was granted to anyone with a ticket.",
    ]
    rows = licences.scan(frame(shipped, [*notices, *plain, "SPDX-License-Identifier: MIT"]), licence_model).collect()
    families = {row["doc_id"]: row["family"] for row in rows}
    assert families == dict.fromkeys(range(len(notices)), "unknown") | {len(notices) + len(plain): "mit"}
    assert not any(row["confirmed"] for row in rows if row["family"] == "unknown")


def test_licence_notices_without_usual_words_are_found(shipped, licence_model):
    # Made-up notices, and sentences that are none.
    notices = {"Shared under CC BY 4.0.": "cc-by", "Distributed under GPLv3.": "gpl", "Bajo la licencia MIT.": "mit", "Lizenziert unter der Apache-Lizenz": "apache"}
    plain = ["Er fuhr mit dem Zug nach Berlin und kam mit dem Bus nach Hause.", "The terms of the work are free for the public.", "Version 2.0 of the file is subject to review."]
    rows = licences.scan(frame(shipped, [*notices, *plain]), licence_model).collect()
    assert {row["doc_id"]: row["family"] for row in rows} == dict(enumerate(notices.values()))


GPL_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
BSD_TEXT = """Copyright (c) 2020, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def test_licence_notices_wrapped_over_lines_are_found(shipped, licence_model):
    prose = "\n".join(f"At the meeting in the town hall it was clear for number {i}" for i in range(40))
    commented = "\n".join(f"# {line}" for line in ["", *GPL_HEADER.split("\n"), "", "Made for tests."])
    texts = [GPL_HEADER, BSD_TEXT, MPL_HEADER, commented, f"{prose}\n{GPL_HEADER}\n{prose}", "Released under the\nMIT License.\n\nReleased under the MIT License."]
    rows = licences.scan(frame(shipped, texts), licence_model).collect()
    found = {(row["doc_id"], row["paragraph"], row["lines"], row["family"]) for row in rows}
    assert {(0, 0, 4, "gpl"), (1, 1, 1, "proprietary"), (1, 3, 2, "bsd"), (2, 0, 3, "mpl"), (3, 1, 4, "gpl"), (5, 0, 2, "mit"), (5, 3, 1, "mit")} <= found
    assert [row["family"] for row in rows if row["doc_id"] == 4] == ["gpl"]
    assert len(rows) == len(found)
