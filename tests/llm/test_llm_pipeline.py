"""The stages of the corpus pipeline on small tables with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "`a.b` string, doc_id long, text string, lang string, source string, document int, votes string, component_id long, text_2 int"
STAGES = dict(corpus_pipeline.STAGES)
FILTERS = [name for name, _ in corpus_pipeline.STAGES[:-1]]


def _prose(seed, words=80):
    rng = random.Random(seed)
    made = [rng.choice("river stone garden letter window market bridge winter paper silver".split()) + rng.choice(["", "s", "ing"]) for _ in range(words)]
    return " ".join(word + "." if i % 9 == 8 else word for i, word in enumerate(made))


def _docs(spark, texts):
    rows = [(f"x{i}", key, text, lang, None, i, "v", -1, None) for i, (key, text, lang) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _rows():
    rows = [(i, _prose(i), "en") for i in range(30)]
    rows += [(100, _prose(3) + " end", "en"), (101, _prose(3), None), (102, None, "en"), (103, "", None), (104, "###&&& $$$ " * 60, "en"), (None, _prose(50), None)]
    return rows + [rows[5]]


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns_and_good_rows(spark, name):
    docs = _docs(spark, _rows())
    kept = STAGES[name](spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    before, after = ([tuple(r) for r in frame.collect()] for frame in (docs, kept))
    assert set(after) <= set(before) and len(after) == len(set(after))
    keys = [row[1] for row in after]
    if name == "near duplicates":  # a key that is repeated as a whole names one document
        assert sorted(keys, key=str) == sorted([row[1] for row in before if row[1] not in (100, 101)], key=str)
    else:
        assert {*range(30), 100, 101, None} <= {*keys} and not {102, 103, 104} & {*keys}


def test_packing_takes_every_text(spark):
    docs = _docs(spark, _rows())
    pieces = STAGES["packing"](spark, docs, "").collect()
    assert {p.doc_id for p in pieces} == {row[0] for row in _rows()}


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_an_empty_table(spark, name):
    assert STAGES[name](spark, _docs(spark, []), "").count() == 0


def test_run_applies_all_stages(spark, tmp_path):
    _docs(spark, _rows()).write.parquet(f"{tmp_path}/documents.parquet")
    assert {p.doc_id for p in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {*range(30), None}
