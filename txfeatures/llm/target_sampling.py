"""Importance resampling towards a target corpus: the documents that read most like it are drawn most often.

Texts are described by hashed counts of their words and word pairs. A bucket's gain is the log-ratio of its
share in the target and in the corpus, and a document's weight is the mean gain of its features. Adding
Gumbel noise to the weights and keeping the highest sums draws without replacement, each document in
proportion to the exponential of its weight. The noise is a hash of the document's id, so reruns agree.

The corpus is read twice: once for the bucket counts, which tasks add up before anything is shuffled, and once
for the weights. What goes through the driver is one number per bucket.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table
from txfeatures.llm.span_checksums import span_checksums
from txfeatures.llm.storage import stored

#: Texts are hashed in groups of about this many bytes.
GROUP_BYTES = 1 << 20


@functools.cache
def word_bytes() -> np.ndarray:
    """The byte that each byte counts as: letters in lower case, digits, all beyond ASCII; 0 for those between words."""
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low:high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = table[0x61:0x7B]
    return table


def feature_buckets(texts: list[bytes], buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all texts together: the bucket of each feature, the text it is from, and the words of each text.

    Features are runs of 1 to ``longest`` words, joined by one space; the bucket is their CRC-32 modulo ``buckets``.
    """
    data = word_bytes()[np.frombuffer(b"\0".join([*texts, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(data != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(text_ends, starts, side="right")
    # The words again, with exactly one space after each.
    sizes = ends - starts
    kept = np.zeros(len(data) + 1, bool)
    kept[:-1] = data != 0
    kept[ends] = True
    joined = np.where(data == 0, 0x20, data).astype(np.uint8)[kept[:-1]]
    starts = np.cumsum(sizes + 1) - sizes - 1
    ends = starts + sizes
    found, owners = [], []
    for n in range(1, longest + 1):
        firsts = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:])
        found.append(span_checksums(joined, starts[firsts], ends[firsts + n - 1]) % np.uint32(buckets))
        owners.append(owner[firsts])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def grouped(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of an Arrow column as bytes, in groups of bounded size; null texts are empty."""
    group, size = [], 0
    for text in column:
        group.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def bucket_counts(docs: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in grouped(batch.column(0)):
                total += np.bincount(feature_buckets(texts, buckets, longest)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    parts = docs.select(text_col).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the log-ratio of its smoothed shares in the target and in the corpus, in floored thousandths."""
    n, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in floored thousandths, from a hash of ``seed`` and the id (a null id counts as empty text)."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def weigh_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    target_text_col: str = "text", buckets: int = 10_000, longest: int = 2) -> DataFrame:
    """One row per input row: its id, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its features.

    A text without words (null texts included) has weight 0. Every text is read whole.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest),
                         bucket_counts(target, target_text_col, buckets, longest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in grouped(batch.column(text_col)):
                found, owner, words = feature_buckets(texts, buckets, longest)
                n = np.bincount(owner, minlength=len(texts))
                total = np.bincount(owner, gains[found], len(texts)).astype(np.int64)
                ids = batch.column(id_col).slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (words, n, total // np.maximum(n, 1)))], names)

    names = [id_col, "n_words", "n_features", "weight"]
    schema = docs.select(id_col, *[F.lit(0).cast("long").alias(c) for c in names[1:]]).schema
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def rank_highest(scored: DataFrame, id_col: str, eligible: Column, share_percent: int) -> DataFrame:
    """``scored`` with ``rank`` 1, 2, ... for the highest ``share_percent`` % of the eligible rows, null for others.

    Ties go to the smaller id. Scores are whole thousandths of a logarithm, so they take some ten thousand values
    at any table size. Rows are ranked within their score and moved up by the number of rows with a higher one,
    so no task sorts them all.
    """
    flagged = scored.withColumn("_eligible", eligible)
    per_score = flagged.where("_eligible").groupBy(F.col("score").alias("_score")).agg(F.count("*").alias("_n"))
    down = W.orderBy(F.col("_score").desc())
    levels = per_score.select("_score", F.coalesce(F.sum("_n").over(down.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("_above"),
                              F.sum("_n").over(W.partitionBy()).alias("_total"))
    rest = [F.col(c) for c in scored.columns if c not in (id_col, "score")]
    own = W.partitionBy("score", "_eligible").orderBy(F.col(id_col).asc_nulls_last(), *rest)
    place = F.row_number().over(own) + F.col("_above")
    drawn = F.col("_eligible") & (place <= F.floor(F.col("_total") * share_percent / 100))
    return (flagged.join(F.broadcast(levels), F.col("score") == F.col("_score"), "left")
            .withColumn("rank", F.when(drawn, place).cast("long")).select(*scored.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             share_percent: int = 25, min_words: int = 20, seed: int = 7, **features) -> DataFrame:
    """Draw ``share_percent`` % of the documents with at least ``min_words`` words, weighted towards ``target``.

    Returns one row per input row: its id, ``n_words``, ``n_features``, ``weight``, ``score`` (weight plus noise) and
    ``rank`` (1 for the highest score; null if not drawn). ``features`` goes to ``weigh_documents``. Rows that share an id
    share the noise; repeated rows are ranked one by one. An empty table gives an empty result, and an empty target
    gives all buckets the share that smoothing leaves. Other input columns are ignored, whatever their names.
    """
    weighed = weigh_documents(docs, target, id_col, text_col, **features)
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(id_col, seed)), "target-scores")
    return rank_highest(scored, id_col, F.col("n_words") >= min_words, share_percent)


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarter of the documents drawn for their likeness to the ``benchmark`` texts."""
    drawn = resample(raw_table(spark, base_dir, "documents"), raw_table(spark, base_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
