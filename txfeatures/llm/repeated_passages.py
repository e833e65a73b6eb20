"""Removal of passages that an earlier text already has, word by word.

1. Every window of 50 words is assigned to an anchor, the least hash of its short word runs. Equal windows have equal
   anchors, so only windows whose anchor occurs in several texts can repeat. Neighbouring windows with the same
   anchor form one segment.
2. Equal segments collapse to the first text that has them. Later texts lose those segments as a whole.
3. Different segments with the same anchor may overlap in part. They are gathered into shards by anchor. Each shard
   builds an FM-index and streams its segments through it, which gives the first text of every window.
4. An anchor with too many different segments for one index is divided: its windows are told apart by a longer passage
   around the anchor, which equal windows share as well. The finer segments take steps 2 and 3 again. Each division
   halves what is left of a window, so after six of them a passage is a whole window and nothing is left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table
from txfeatures.llm.fm_index import FMIndex
from txfeatures.llm.storage import stored
from txfeatures.llm.word_hashes import mixed, powers, window_hashes, word_hashes

RUN = 8
#: Words of a shard's segments. More shards are used for more text.
SHARD_WORDS = 1_000_000
#: Different segments of one anchor that an index takes. The segments of a fuller anchor are divided over several indexes.
ANCHOR_SEGMENTS = 2_000


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - size + width], values[size - width:]) if size > width else values


def passage_hashes(words: np.ndarray, size: int, level: int) -> np.ndarray:
    """For every window, the hash of a passage in it that grows with ``level`` from the least word run to the whole window.

    Each level adds half of the words that are left, before the passage if the window has as many there, else after
    it. That depends on the window's own words only, so equal windows have equal passages at every level.
    """
    run = min(RUN, size)
    first = np.arange(len(words) - size + 1)
    low = first + np.lib.stride_tricks.sliding_window_view(window_hashes(words, run), size - run + 1).argmin(axis=1)
    high = low + run
    for _ in range(level):
        left = size - (high - low)
        half = (left + 1) // 2
        before = low - first >= half
        low, high = np.where(before, low - half, low), np.where(before, high, high + left - half + 1)
    return span_hashes(words, low, high)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span of words."""
    up, down = powers(1 << max(16, len(words).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def segments_of(words: np.ndarray, size: int, level: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, content hash, first word, number of words`` of each segment of one text.

    From ``level`` 1 on, the anchor is a longer passage (``passage_hashes``). Once that is the whole window, every
    window is a segment.
    """
    if len(words) < size:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    run = min(RUN, size)
    anchors = passage_hashes(words, size, level) if level else sliding_least(window_hashes(words, run), size - run + 1)
    single = level > 0 and level >= (size - run).bit_length()
    heads = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | single]))
    ends = np.append(heads[1:], len(anchors)) + size - 1
    content = span_hashes(words, heads, ends)
    return anchors[heads].view(np.int64), content.view(np.int64), heads, ends - heads


def find_segments(texts: DataFrame, size: int) -> DataFrame:
    """``anchor, content, id, start, length`` of all segments of all texts."""
    names = ["anchor", "content", "start", "length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                found = [segments_of(word_hashes(t.as_py()), size) for t in part.column("text")]
                ids = np.repeat(part.column("id").to_numpy(), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([*[pa.array(np.concatenate([f[k] for f in found])) for k in range(4)], pa.array(ids)],
                                                 [*names, "id"])

    return texts.mapInArrow(run, "anchor long, content long, start long, length long, id long")


def with_words(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """``segments`` (anchor, content, kinds, id, start, length) with the word hashes of each, from the text of ``id``."""
    wanted = segments.groupBy("id").agg(F.collect_list(F.struct("anchor", "content", "kinds", "start", "length")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = word_hashes(batch.column("text")[row].as_py())
                parts = batch.column("parts")[row].as_py()
                cut = [words[p["start"]:p["start"] + p["length"]].tobytes() for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array([p[c] for p in parts], pa.int64()) for c in ("anchor", "content", "kinds")],
                     pa.array([batch.column("id")[row].as_py()] * len(parts), pa.int64()), pa.array(cut, pa.binary())],
                    ["anchor", "content", "kinds", "id", "words"])

    # A repeated row supplies its segments again.
    return texts.join(wanted, "id").mapInArrow(run, "anchor long, content long, kinds long, id long, words binary")


def earlier_stretches(ids: np.ndarray, least: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``segment, from, to`` of each stretch of windows that a text before ``ids`` has."""
    found = []
    for k, (own, first) in enumerate(zip(ids, least)):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], first < own, [0]])))
        found += [(k, a, b) for a, b in edges.reshape(-1, 2)]
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def search_shards(segments: DataFrame, size: int, shards: int) -> DataFrame:
    """``anchor, content, low, high``: the windows of each segment that an earlier text has, by an FM-index per shard."""
    def search(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        index = FMIndex([np.frombuffer(w.as_py(), np.uint64) for w in table.column("words")], ids, size)
        segment, low, high = earlier_stretches(ids, index.least_owners())
        return pa.table({"anchor": table.column("anchor").to_numpy()[segment], "content": table.column("content").to_numpy()[segment],
                         "low": low, "high": high})

    keyed = segments.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    return keyed.groupBy("shard").applyInArrow(search, "anchor long, content long, low long, high long")


def divide_segments(segments: DataFrame, size: int, level: int) -> DataFrame:
    """The finer segments of each segment at ``level``, with their words; ``of`` names the segment they are cut from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = np.frombuffer(batch.column("words")[row].as_py(), np.uint64)
                found = segments_of(words, size, level)
                n = len(found[0])
                cut = [words[a:a + k].tobytes() for a, k in zip(found[2], found[3])]
                same = [np.full(n, batch.column(c)[row].as_py(), np.int64) for c in ("anchor", "content", "id")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*same, *found)] + [pa.array(cut, pa.binary())],
                                                 ["of_anchor", "of_content", "id", "anchor", "content", "start", "length", "words"])

    return segments.mapInArrow(run, "of_anchor long, of_content long, id long, anchor long, content long, start long, length long, words binary")


def compared_anchors(distinct: DataFrame) -> DataFrame:
    """``anchor, kinds``: anchors whose different segments (anchor, content, id) first occur in different texts."""
    return (distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("id").alias("first"), F.max("id").alias("last"))
            .where("first < last").select("anchor", "kinds"))


def search_segments(segments: DataFrame, size: int, level: int = 0) -> DataFrame:
    """``anchor, content, low, high``: the windows of each different segment that an earlier text has.

    ``segments`` has ``anchor, content, kinds, id, words``. Anchors with too many kinds for one index are divided.
    """
    indexed = segments.where(F.col("kinds") <= ANCHOR_SEGMENTS)
    volume = indexed.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    found = search_shards(indexed.drop("kinds"), size, int(volume // SHARD_WORDS) + 1)
    full = segments.where(F.col("kinds") > ANCHOR_SEGMENTS)
    if full.isEmpty():
        return found
    finer = stored(divide_segments(full, size, level + 1), "finer-segments")
    distinct = stored(finer.groupBy("anchor", "content").agg(F.min("id").alias("id")), "distinct-segments")
    # Equal content means equal words, whichever row they come from.
    several = stored(finer.join(compared_anchors(distinct), "anchor").groupBy("anchor", "content", "kinds")
                     .agg(F.min("id").alias("id"), F.first("words").alias("words")), "segment-words")
    spans = repeated_windows(finer.drop("words"), distinct, search_segments(several, size, level + 1), size)
    return found.unionByName(spans.select(F.col("of_anchor").alias("anchor"), F.col("of_content").alias("content"), "low", "high"))


def repeated_windows(segments: DataFrame, distinct: DataFrame, partly: DataFrame, size: int) -> DataFrame:
    """``segments`` with ``low, high``: their windows that an earlier text has, counted like ``start``.

    Segments equal to one of an earlier text are repeated as a whole, the first ones where ``partly`` says so.
    """
    owned = segments.join(distinct.select("anchor", "content", F.col("id").alias("first")), ["anchor", "content"])
    whole = owned.where("id > first").withColumn("low", F.col("start")).withColumn("high", F.col("start") + F.col("length") - size + 1)
    part = (owned.where("id = first").join(partly, ["anchor", "content"])
            .withColumn("low", F.col("start") + F.col("low")).withColumn("high", F.col("start") + F.col("high")))
    return whole.unionByName(part)


def repeated_spans(texts: DataFrame, size: int) -> DataFrame:
    """``id, start, end``: word spans of ``texts`` (id, text) made of windows that a text with a smaller id has."""
    segments = find_segments(texts, size)
    shared = segments.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("anchor")
    segments = stored(segments.join(shared, "anchor"), "shared-segments")
    distinct = stored(segments.groupBy("anchor", "content").agg(F.min("id").alias("id"), F.min_by("start", F.struct("id", "start")).alias("start"),
                                                              F.first("length").alias("length")), "distinct-segments")
    several = stored(with_words(distinct.join(compared_anchors(distinct), "anchor"), texts), "segment-words")
    return (repeated_windows(segments, distinct, search_segments(several, size), size)
            .select("id", F.col("low").alias("start"), (F.col("high") + size - 1).alias("end")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50) -> DataFrame:
    """``id_col, n_words, n_removed, text``: every text without the passages that a text with a smaller id has.

    A passage is ``size`` consecutive words or more; words end at ASCII white space and are compared as they are,
    by 64-bit hashes. All windows are judged on the input texts. The kept words are joined by one space. Null texts have no words.
    Repeated rows share an id, so they do not remove each other's words. Other columns are ignored; an empty table
    gives an empty result. Ids are whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = repeated_spans(texts, size).distinct().groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, cuts in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or "").translate(SPACES).split(" ")
                words = [w for w in words if w]
                gone = np.zeros(len(words) + 1, np.int64)
                for cut in cuts.as_py() or ():
                    gone[cut["start"]] += 1
                    gone[cut["end"]] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                total.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(" ".join(w for w, g in zip(words, gone) if not g) if removed[-1] else " ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             [id_col, "n_words", "n_removed", "text"])

    return texts.join(spans, "id", "left").mapInArrow(run, f"`{id_col}` long, n_words long, n_removed long, text string")


#: Every ASCII white space character becomes a space.
SPACES = {c: " " for c in range(0x09, 0x0E)}


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one, and a digest of the rest."""
    kept = remove_repeated_passages(raw_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
