"""Periodic runs of words: passages that repeat a short stretch of words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are identical) that holds the
period several times and that no neighbouring word extends. Runs come from looping generators, broken
pagination and filled-up pages.

Each text is searched on its own, in two steps. A word of a run occurs in it once per period, so a word that
is rarer than that within its segment belongs to no run and splits the segment. Splitting makes other words
rare, so it is repeated until nothing changes. Ordinary prose falls apart here. What is left is scanned for
the lags at which its words recur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfeatures.llm.expressions import bind
from txfeatures.llm.word_hashes import window_hashes

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"
#: Splitting ends when a pass frees less than this share of the words; the scan is right without it.
LEAST_GAIN = 1 / 1000


def stretches(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def long_stretches(inside: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = stretches(inside)
    long = ends - starts >= min_words
    return starts[long], ends[long]


def split_by_frequency(words: np.ndarray, min_words: int, min_periods: int) -> list[tuple[int, int]]:
    """Segments in which every word occurs at least ``min_periods`` times; no run reaches outside them.

    ``words`` holds a number below its length for each word. Segments that a pass leaves whole are settled and
    are not counted again.
    """
    settled: list[tuple[int, int]] = []
    starts, ends = long_stretches(np.bincount(words, minlength=1)[words] >= min_periods, min_words)
    while len(starts):
        sizes = ends - starts
        offsets = np.cumsum(sizes) - sizes
        segment = np.repeat(np.arange(len(starts)), sizes)
        at = np.arange(sizes.sum()) - np.repeat(offsets - starts, sizes)
        _, group, counts = np.unique(segment * len(words) + words[at], return_inverse=True, return_counts=True)
        frequent = counts[group] >= min_periods
        whole = np.logical_and.reduceat(frequent, offsets)
        few = len(frequent) - frequent.sum() < LEAST_GAIN * len(frequent)
        settled += [(int(a), int(b)) for a, b in zip(starts[whole | few], ends[whole | few])]
        if few:
            break
        inside = np.zeros(len(words), bool)
        inside[at] = frequent & ~whole[segment]
        # Neighbouring segments have a split word between them, so they stay apart.
        starts, ends = long_stretches(inside, min_words)
    return sorted(settled)


def scan_lags(words: np.ndarray, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of one segment.

    Windows of 1, 2, 4, ... words get a number each, equal for equal windows. In a run, a window that is
    as long as the period and under twice as long next recurs exactly one period later. Neighbouring windows
    that recur at one such lag make up a run with that period, as far as it goes.
    """
    found, size = [], 1
    names = words
    while min_periods * (size // 2 + 1) <= len(words) and len(names):
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        lag = np.zeros(len(names), np.int64)
        lag[order[:-1][same]] = (order[1:] - order[:-1])[same]
        lag[(lag <= size // 2) | (lag > size)] = 0
        cuts = np.flatnonzero(np.diff(lag, prepend=0, append=0))
        starts, periods = cuts[:-1], lag[cuts[:-1]]
        lengths = np.diff(cuts) - 1 + size + periods
        long = (periods > 0) & (lengths >= np.maximum(min_words, min_periods * periods))
        found += zip(starts[long].tolist(), lengths[long].tolist(), periods[long].tolist())
        pairs = names[:-size] * len(words) + names[size:]
        names = np.unique(pairs, return_inverse=True)[1]
        size *= 2
    return found


def find_runs(words: list, min_words: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """All runs of a list of words as ``(start, length, period)``, by start and then period.

    A run has at least ``min_words`` words and ``min_periods`` periods (3 or more).
    """
    if min_periods < 3:
        raise ValueError("min_periods must be at least 3")
    if len(words) < min_words:
        return []
    numbers = np.fromiter(map({}.setdefault, words, range(len(words))), np.int64, len(words))
    # This many words of a run, at least, recur one period later.
    shared = min_words - min_words // min_periods
    found = []
    for start, end in split_by_frequency(numbers, min_words, min_periods):
        segment = numbers[start:end]
        windows = window_hashes(segment.astype(np.uint64) + np.uint64(1), shared)
        _, group, counts = np.unique(windows, return_inverse=True, return_counts=True)
        depth = np.zeros(len(segment) + 1, np.int64)
        recurs = np.flatnonzero(counts[group] > 1)
        np.add.at(depth, recurs, 1)
        np.add.at(depth, recurs + shared, -1)
        for a, b in zip(*long_stretches(np.cumsum(depth[:-1]) > 0, min_words)):
            part = np.unique(segment[a:b], return_inverse=True)[1]
            found += [(int(start + a) + s, length, period) for s, length, period in scan_lags(part, min_words, min_periods)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that repeat the first period of a run."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def with_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed",
              min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """``docs`` with ``text_col`` replaced by its runs and by the text that is left when each keeps one period.

    Words end at ASCII white space; ``start`` counts words from 0, and kept words are joined by one space. A null
    or empty text has no runs and an empty rest. Repeated rows give repeated results, an empty table an empty
    one. Input columns named like the two new ones are replaced. Texts are searched one by one and whole, so
    the longest text bounds a task's memory.
    """
    keep = [c for c in docs.columns if c not in (text_col, runs_col, collapsed_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
        for batch in batches:
            runs, rest = [], []
            for text in batch.column(text_col):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                found = find_runs(words, min_words, min_periods)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                rest.append(b" ".join(collapse(words, found)))
            columns = [pa.array(runs, kind), pa.array(rest, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], *columns], [*keep, runs_col, collapsed_col])

    schema = docs.select(*keep, F.array().cast(RUNS_TYPE).alias(runs_col), F.lit("").alias(collapsed_col)).schema
    return docs.select(*keep, text_col).mapInArrow(run, schema)


def strongest_run(runs: Column) -> Column:
    """The run with the greatest exact ratio of length to period, the first of equal ones; null without runs."""
    def better(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUNS_TYPE[len("array<"):-1]), better)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the number of runs, the strongest one, and digests of all runs and of the collapsed text.

    ``runs_sha256`` covers a line ``start,length,period`` for every run, by start and then period.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = with_runs(docs.select(id_col, text_col), text_col)
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), bind(F.col("runs"), strongest_run).alias("run"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(id_col, "n_runs", "run.start", "run.length", "run.period",
             F.expr("1000 * run.length div run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
