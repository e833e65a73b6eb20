"""Language identification in two steps: the language family, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table
from txfeatures.llm.features import linear_svm, margin, ngram_profile, sigmoid

UNKNOWN = "und"
DIMS = 2048

#: Language codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "as bn gu hi mr ne or pa sa si ur",
    "turkic": "az ba kk ky tr tt ug uz",
    "uralic": "et fi hu",
}


def family_of(lang: str) -> str:
    base = lang.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if base in codes.split()), lang)


class Choice(NamedTuple):
    """One-versus-one machines among ``names``; ``weights[k]`` is positive for the first of pair k."""

    names: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Choice:
        names = sorted(set(labels))
        pairs = list(combinations(range(len(names)), 2))
        fitted = []
        for a, b in pairs:
            rows = (labels == names[a]) | (labels == names[b])
            fitted.append(linear_svm(x[rows], labels[rows] == names[a]))
        return cls(names, pairs, np.array(fitted).reshape(len(pairs), x.shape[1] + 1))

    def pick(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winner of each row, and its mean probability against the others."""
        wins = np.zeros((len(x), len(self.names)))
        for (a, b), w in zip(self.pairs, self.weights):
            p = sigmoid(4 * margin(x, w))
            wins[:, a] += p
            wins[:, b] += 1 - p
        best = wins.argmax(axis=1)
        rivals = max(1, len(self.names) - 1)
        return best, wins[np.arange(len(x)), best] / rivals if self.pairs else np.ones(len(x))


class LanguageModel(NamedTuple):
    families: Choice
    languages: dict[str, Choice]

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        family = np.array([family_of(lang) for lang in langs], object)
        return cls(Choice.fit(x, family), {f: Choice.fit(x[family == f], langs[family == f]) for f in sorted(set(family))})

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        best, score = self.families.pick(x)
        out = np.empty(len(x), object)
        for i, name in enumerate(self.families.names):
            rows = best == i
            if rows.any():
                inner, sure = self.languages[name].pick(x[rows])
                out[rows] = [self.languages[name].names[k] for k in inner]
                score[rows] = score[rows] * sure
        return list(out), score


def profiles(texts: list[str]) -> np.ndarray:
    return np.array([ngram_profile(t, DIMS) for t in texts], np.float32).reshape(len(texts), DIMS)


def held_out(id_col: Column, folds: int = 5) -> Column:
    """True for the rows of fold 0, which never train a model."""
    return F.crc32(id_col.cast("string")) % folds == 0


def training_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int) -> DataFrame:
    """Up to ``per_language`` labelled texts of each language outside fold 0, those with the least id hashes."""
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & ~held_out(F.col(id_col)))
    order = W.partitionBy(lang_col).orderBy(F.xxhash64(id_col), F.col(id_col))
    ids = (usable.select(F.col(id_col), F.col(lang_col)).withColumn("_rank", F.row_number().over(order))
           .where(F.col("_rank") <= per_language).select(id_col).distinct())
    return (usable.select(F.col(id_col), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .join(F.broadcast(ids), id_col, "left_semi"))


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 250) -> LanguageModel | None:
    """Learn from a bounded sample: at most ``per_language`` whole texts of each language.

    The executors turn texts into profiles; only those reach the driver. None without labelled text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = profiles(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([r.tobytes() for r in x], pa.binary())], ["lang", "x"])

    sample = training_sample(docs, id_col, text_col, lang_col, per_language)
    rows = sample.select("text", "lang").mapInArrow(run, "lang string, x binary").collect()
    if not rows:
        return None
    rows.sort()
    return LanguageModel.fit(np.array([np.frombuffer(r.x, np.float32) for r in rows]), np.array([r.lang for r in rows], object))


def predict_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                      pred_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its score from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there is no
    model. Repeated rows get equal predictions; an empty table stays empty. Input columns
    named like the two results are replaced.
    """
    keep = [c for c in docs.columns if c not in (pred_col, score_col)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            usable = [i for i, t in enumerate(texts) if shared.value and any(map(str.isalpha, t))]
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            for start in range(0, len(usable), 1024):
                part = usable[start:start + 1024]
                found, scores[part] = shared.value.predict(profiles([texts[i] for i in part]))
                for i, lang in zip(part, found):
                    langs[i] = lang
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(langs, pa.string()), pa.array(scores)],
                                             [*keep, pred_col, score_col])

    schema = docs.select(*keep, F.lit("").cast("string").alias(pred_col), F.lit(0.0).alias(score_col)).schema
    return docs.select(*keep).mapInArrow(run, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside the held-out fold."""
    docs = raw_table(spark, base_dir, "documents")
    predicted = predict_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
