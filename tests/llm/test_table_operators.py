"""Source mixing, language and quality models and neighbour search on small built tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txfeatures.llm import language_id, nearest, quality_model, source_mix

DOCS = "doc_id long, text string, source string, lang string, n_chars long, copies string, target string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, lang, len(t or ""), "x", "y") for i, t, s, lang in rows], DOCS)


def filled(sizes, weights, total, cap):
    """Shares by weight, with the excess of full sources dealt out again until none is above."""
    target, full, left = {}, set(), total
    while len(full) < len(sizes):
        free = [s for s in sizes if s not in full]
        unit = left / sum(weights[s] for s in free)
        over = [s for s in free if unit * weights[s] > cap * sizes[s]]
        if not over:
            return target | {s: unit * weights[s] for s in free}
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
            full.add(s)
    return target


def mixed(df):
    return source_mix.mix_sources(df).select("doc_id", "mix.*").toPandas()


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(5)
    sizes = {"b": 300, "a": 40, "é": 500, "Z": 700, None: 900, "hot": 3000}
    rows = [(i, "w " * rng.randint(0, 9), s, None) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(10_000, None, "a", None), (10_001, "", None, None), (10_002, "w", "hot", None), (10_002, "w", "hot", None)]
    df = docs(spark, rows)
    got = mixed(df)
    assert len(got) == len(rows)
    source = {r[0]: r[2] for r in rows}
    words = {s: sum((r[1] or "").count("w") for r in rows if r[2] == s) for s in sizes}
    order = ["Z", "a", "b", "hot", "é", None]
    want = filled(words, dict(zip(order, [3, 1, 2, 3, 1, 2])), 1.5 * sum(words.values()), 2)
    got["source"] = got.doc_id.map(source)
    for s in sizes:
        part = got[got.source.isna() if s is None else got.source == s]
        assert part.target.unique() == pytest.approx([want[s]])
        assert (part["size"] * part.copies).sum() == pytest.approx(want[s], rel=0.15)
    assert got.copies.max() <= 2
    again = mixed(df.repartition(3))
    assert dict(zip(got.doc_id, got.copies)) == dict(zip(again.doc_id, again.copies))
    assert source_mix.mix_sources(df.limit(0)).count() == 0


WORDS = {"en": "the and with this that have from they which would there their", "de": "der und nicht sich auch eine werden durch nach schon über",
         "fr": "les des une dans pour avec être mais leur cette vous très", "es": "los las una para con pero como está muy también años señor"}


def written(lang, rng):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(30))


def test_languages_of_held_out_rows(spark):
    rng = random.Random(3)
    rows = [(i, written(lang, rng), "s", lang) for i, lang in enumerate(["en", "de", "fr", "es"] * 60)]
    odd = [(900, None, "s", "en"), (901, "", "s", "en"), (902, "123 !? 4", "s", "de"), (903, written("fr", rng), "s", None), (903, written("fr", rng), "s", None),
           (904, written("de", rng) * 800, None, None)]
    df = docs(spark, rows + odd).withColumn("score", F.lit("clash"))
    got = language_id.predict_languages(df, language_id.fit_languages(df)).toPandas()
    assert len(got) == len(rows) + len(odd)
    found = dict(zip(got.doc_id, got.lang_pred))
    assert sum(found[i] == lang for i, _, _, lang in rows) >= 0.98 * len(rows)
    assert [found[i] for i in (900, 901, 902, 903, 904)] == ["und", "und", "und", "fr", "de"]
    assert got.score.between(0, 1).all()


def test_no_labelled_text_gives_unknown(spark):
    df = docs(spark, [(1, "some text", "s", None)])
    assert language_id.fit_languages(df) is None
    assert [r.lang_pred for r in language_id.predict_languages(df, None).collect()] == ["und"]


def test_family_is_predicted_before_language():
    rng = random.Random(1)
    langs = np.array(["en", "de", "fr", "es"] * 30, object)
    model = language_id.LanguageModel.fit(language_id.profiles([written(x, rng) for x in langs]), langs)
    assert model.families.names == ["germanic", "romance"]
    assert model.languages["romance"].names == ["es", "fr"]


def test_quality_scores_separate_labelled_kinds(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(400):
        good = i % 3 > 0
        text = written("en", rng) if good else " ".join(f"{w}###" for w in written("en", rng).split())
        rows.append((i, text, "good" if good or i % 2 else "bad", "en"))
        if i % 2:
            labels.append((i, int(good)))
    rows += [(1000, None, None, None), (1001, " ", None, None), (1002, written("en", rng) * 500, None, None)]
    df = docs(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    marks = spark.createDataFrame([*labels, (1, None), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_model.score_documents(df, quality_model.fit_quality(df, marks)).collect()}
    unlabelled = [i for i in range(400) if i % 2 == 0]
    assert sum(got[i].kept == (i % 3 > 0) for i in unlabelled) >= 0.97 * len(unlabelled)
    assert [got[i].score for i in (1000, 1001)] == [0, 0] and got[1002].kept
    none = quality_model.fit_quality(df, marks.limit(0))
    assert none is None and quality_model.score_documents(df, none).where("score = 0.5").count() == 401


@pytest.mark.parametrize("dims", [3, 1500])
def test_neighbours_equal_brute_force(spark, dims):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, dims)).astype(np.float32)
    vectors[100:200] = vectors[100]  # a third of all rows is the same vector
    vectors[7] *= 1000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (510, [0.0] * dims), (520, [float("nan")] * dims), (530, [None] + [1.0] * (dims - 1)), (540, [float("inf")] * dims), (3, rows[3][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(df, F.col("vec_id") % 10 == 0, k=8, query_block=16, row_block=64).collect()
    exact = vectors.astype(float)
    for q in range(0, 300, 10):
        scores = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:8]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.vec_id for r in mine] == order
        assert [r.score for r in mine] == pytest.approx(scores[order].tolist(), rel=1e-12)
    assert len(got) == 30 * 8


def test_neighbours_of_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0])], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(df, F.col("vec_id") == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 1, 0.5)]
    assert nearest.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
