"""The corpus pipeline from documents to tokens. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = {
    "en": "the of and that with house water from which people were there would when your said each their time".split(),
    "de": "der die und das nicht haus wasser von welche leute waren dort würde wenn dein sagte jeder ihre zeit ein".split(),
}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng = random.Random(1)
    text = lambda lang, n=120: " ".join(rng.choice(WORDS[lang]) for _ in range(n))
    rows = [(i, text(lang), lang if i % 5 else None, source) for i, (lang, source) in enumerate([("en", "a"), ("de", "b"), ("en", None)] * 30)]
    rows += [(100, rows[0][1] + "  ", "en", "a"), (101, rows[1][1] + " ende", "de", "b"), (102, None, "en", "a"), (103, "12 34", None, "b"), (104, "", "de", None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    documents = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, lang string, source string, n_chars int, place string")
    documents.write.parquet(f"{folder}/documents.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        kept[name] = docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
    return documents, kept


def test_each_stage_takes_its_decisions(stages):
    documents, kept = stages
    ids = {name: {r.doc_id for r in docs.select("doc_id").collect()} for name, docs in kept.items()}
    assert ids["language"] == {*range(90), 100, 101}
    assert ids["language"] - ids["exact copies"] == {0}
    assert ids["exact copies"] - ids["near copies"] == {101}
    assert ids["tokens"] == ids["source mix"] <= ids["near copies"]
    assert all(docs.columns == documents.columns for name, docs in kept.items() if name != "tokens")
    assert all(r.lang for r in kept["language"].collect())


def test_tokens_stand_for_the_whole_text(stages):
    _, kept = stages
    rows = kept["tokens"].collect()
    assert rows and all(len(r.token_ids) >= len(r.text.split()) / 2 for r in rows)
