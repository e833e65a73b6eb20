"""Quality classifier by co-training: text content and page metadata teach each other."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table
from txfeatures.llm.features import logistic, margin, ngram_profile, sigmoid

TEXT_DIMS = 1024
META_SLOTS = 64


def text_view(text: str) -> np.ndarray:
    """Profile of the text's characters with letter case, and shares of signs, capitals and distinct words."""
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    extra = [len(set(words)) / n, sum(map(str.isupper, words)) / n, sum(not w.isalnum() for w in words) / n,
             text.count("\n") / n, size / n / 20, min(1.0, n / 200)]
    return np.concatenate([ngram_profile(text, TEXT_DIMS, lower=False) * 4, np.array(extra, np.float32)])


def meta_view(source: str | None, lang: str | None, length: int | None) -> np.ndarray:
    """One-hot slots of source and language, and the order of magnitude of the length."""
    out = np.zeros(2 * META_SLOTS + 24, np.float32)
    out[zlib.crc32(f"s:{source}".encode()) % META_SLOTS] = 1
    out[META_SLOTS + zlib.crc32(f"l:{lang}".encode()) % META_SLOTS] = 1
    out[2 * META_SLOTS + min(23, int(length or 0).bit_length())] = 1
    return out


class View(NamedTuple):
    """A classifier and the line that turns its margins into calibrated log-odds."""

    weights: np.ndarray
    line: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return margin(margin(x, self.weights)[:, None], self.line)


class QualityModel(NamedTuple):
    text: View
    meta: View
    mix: np.ndarray

    def scores(self, text: np.ndarray, meta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = self.text.log_odds(text), self.meta.log_odds(meta)
        return sigmoid(margin(np.column_stack([a, b]), self.mix)), sigmoid(a), sigmoid(b)


def co_train(views: list[np.ndarray], labels: np.ndarray, rounds: int = 4, growth: int = 100,
             sure: float = 0.95) -> QualityModel | None:
    """Fit both views on rows with labels 0/1 and rows without (-1).

    A fifth of the labelled rows is kept aside. In every round each view labels the ``growth`` rows
    it is surest of (probability ``sure`` or more) for the other. The rows aside then calibrate both views
    and weigh them, so a view that knows little has little say. None unless both classes occur.
    """
    known = np.flatnonzero(labels >= 0)
    aside, fit_on = known[::5], np.delete(known, np.s_[::5])
    if len(set(labels[aside])) < 2 or len(set(labels[fit_on])) < 2:
        return None
    taught = [labels.copy(), labels.copy()]
    for t in taught:
        t[aside] = -1
    models = []
    for turn in range(rounds + 1):
        models = [logistic(x[t >= 0], t[t >= 0]) for x, t in zip(views, taught)]
        if turn == rounds:
            break
        for teacher in (0, 1):
            pupil = taught[1 - teacher]
            free = np.flatnonzero((pupil < 0) & (labels < 0))
            p = sigmoid(margin(views[teacher][free], models[teacher]))
            for value, belief in ((1, p), (0, 1 - p)):
                best = np.argsort(-belief, kind="stable")[:growth]
                pupil[free[best[belief[best] >= sure]]] = value
    fitted = []
    for x, weights in zip(views, models):
        fitted.append(View(weights, logistic(margin(x[aside], weights)[:, None], labels[aside], ridge=1e-3)))
    odds = np.column_stack([v.log_odds(x[aside]) for v, x in zip(fitted, views)])
    return QualityModel(*fitted, logistic(odds, labels[aside], ridge=1e-3))


def featured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns with both views of each document as float32 bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            text = pa.array([text_view(r["text"] or "").tobytes() for r in rows], pa.binary())
            meta = pa.array([meta_view(r["source"], r["lang"], r["n_chars"]).tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], text, meta], [*keep, "text_view", "meta_view"])

    schema = docs.select(*keep, F.lit(b"").alias("text_view"), F.lit(b"").alias("meta_view")).schema
    return docs.mapInArrow(run, schema)


def as_matrix(values: list[bytes]) -> np.ndarray:
    return np.array([np.frombuffer(v, np.float32) for v in values])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000, pool: int = 3000) -> QualityModel | None:
    """Learn from at most ``sample`` labelled documents and a ``pool`` of others, those with the least id hashes.

    The pool is what the two classifiers label for each other.

    Ids are chosen before any text is read; a document with several labels takes the lowest.
    """
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    least = lambda ids, n: ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    ids = docs.select("doc_id").distinct()
    chosen = least(ids.join(marks, "doc_id"), sample).unionByName(
        least(ids.join(marks, "doc_id", "left_anti").withColumn("quality", F.lit(-1)), pool))
    rows = featured(docs.join(F.broadcast(chosen), "doc_id"), ["doc_id", "quality"]).collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.text_view))
    if not rows:
        return None
    return co_train([as_matrix([r.text_view for r in rows]), as_matrix([r.meta_view for r in rows])],
                    np.array([r.quality for r in rows]))


def score_documents(docs: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """``doc_id, score, text_score, meta_score, kept`` of every document.

    Scores are probabilities of good quality; ``kept`` means ``least`` or more. Texts that are null or
    empty score 0. Without a model (no labels of both classes) other texts score 0.5. Null metadata
    is a value of its own. Repeated rows score alike; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                rows = part.to_pylist()
                if shared.value:
                    scores = shared.value.scores(np.array([text_view(r["text"] or "") for r in rows]),
                                                 np.array([meta_view(r["source"], r["lang"], r["n_chars"]) for r in rows]))
                else:
                    scores = tuple(np.full(len(rows), 0.5) for _ in range(3))
                full = np.array([bool(r["text"] and r["text"].strip()) for r in rows])
                columns = [pa.array(np.where(full, s, 0.0)) for s in scores]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "score", "text_score", "meta_score"])

    schema = docs.select("doc_id", *[F.lit(0.0).alias(c) for c in ("score", "text_score", "meta_score")]).schema
    return docs.mapInArrow(run, schema).withColumn("kept", F.col("score") >= least)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = raw_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    return score_documents(docs, fit_quality(docs, raw_table(spark, base_dir, "labels")))
