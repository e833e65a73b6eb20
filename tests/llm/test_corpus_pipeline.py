"""The pipeline's stages on a small built table with odd rows."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, mix string, ids string"
WORDS = {"en": "the and with this that have from they which would there their", "fr": "les des une dans pour avec être mais leur cette vous très"}


def built(spark):
    rng = random.Random(2)
    rows = []
    for i in range(200):
        lang = ("en", "fr")[i % 2]
        rows.append((i, " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "s"]) for _ in range(40)), lang, f"s{i % 3}"))
    rows += [(300, rows[4][1], "en", None), (301, rows[4][1] + " the", None, "s1"), (302, None, "en", "s1"), (303, "", None, None),
             (304, "12 34 --", "fr", "s2"), rows[7],
             # The credential is made up for this test.
             (305, rows[9][1][::-1] + " password: hunter2hunter2", "en", "s0")]
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, "x", "y") for r in rows], SCHEMA)


def test_stages_take_effect(spark):
    docs = built(spark)
    languages = corpus_pipeline.identify_languages(spark, docs, "")
    ids = {r.doc_id for r in languages.collect()}
    assert ids >= set(range(200)) | {300, 301} and not ids & {302, 303, 304}
    assert {r.doc_id: r.lang for r in languages.collect()}[301] == "en"
    kept = corpus_pipeline.drop_near_duplicates(spark, languages, "").collect()
    assert sorted(r.doc_id for r in kept) == sorted(ids - {300, 301})
    clean = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    assert clean[305].text.endswith(" [REDACTED]") and clean[305].n_chars == len(clean[305].text)
    assert clean[302].text is None and clean[3].text == {r.doc_id: r.text for r in docs.collect()}[3]
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == languages.columns == docs.columns
    assert 0.8 < sum(len((r.text or "").split()) for r in mixed.collect()) / (1.5 * sum(len((r.text or "").split()) for r in docs.collect())) < 1.2
    tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.encode_tokens(spark, docs, "").collect()}
    assert tokens[302] == tokens[303] == 0 and tokens[0] >= 40


def test_near_duplicates_without_unique_ids(spark):
    texts = {r.doc_id: r.text for r in built(spark).collect()}
    rows = [(5, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]),
            (7, texts[4]), (3, texts[4] + " the"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    want = [(5, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (3, texts[4] + " the"), (8, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))


@pytest.mark.parametrize("rows", [0, 3])
def test_stages_accept_tiny_tables(spark, rows):
    docs = built(spark).limit(rows)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() >= 0


def test_run_stores_the_last_stage(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    assert out.where("size(ids) = n_tokens").count() == out.count() > 0
