"""Span checksums and importance resampling against direct computations."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from txfeatures.llm.span_checksums import PORTION, REACH, span_checksums
from txfeatures.llm.target_sampling import resample


def test_checksums_equal_zlib():
    rng = np.random.default_rng(4)
    data = rng.integers(0, 256, 3 * PORTION, np.uint8)
    edges = [0, 1, 2, 3, 4, REACH - 1, REACH, REACH + 1, 2 * REACH, 5 * REACH + 3, 100_003]
    starts = rng.integers(0, len(data) - edges[-1], 80_000)
    ends = starts + rng.choice(edges[:7], len(starts))
    starts, ends = np.append(starts, [7] * len(edges)), np.append(ends, [7 + n for n in edges])
    want = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert span_checksums(data, starts, ends).tolist() == want
    assert len(span_checksums(data, starts[:0], ends[:0])) == 0


def features(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected(docs, target):
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out, pool = {}, []
    for i, text in docs:
        words, all_ = features(text)
        weight = sum(gain(bucket(f)) for f in all_) // len(all_) if all_ else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(all_), weight, score, None]
        if len(words) >= 20:
            pool.append((-score, i))
    for rank, (_, i) in enumerate(sorted(pool)[:25 * len(pool) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def test_draws_as_computed_directly(spark):
    rng = random.Random(2)
    vocabulary = ["Ä", "é1", "the", "The", "x" * 200, "a-b", "naïve", "東京", "don't", "42"] + [f"w{i}" for i in range(300)]
    docs = [(i, rng.choice([" ", "\n", "--"]).join(rng.choices(vocabulary[:rng.choice([12, 310])], k=rng.randint(0, 60))))
            for i in range(900)]
    docs += [(900, None), (901, ""), (902, "!?"), (903, "y" * 100_000), (904, "hot word " * 30_000)]
    target = [" ".join(rng.choices(vocabulary[:12], k=40)) for _ in range(20)] + [None]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, rank int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    got = {r[0]: tuple(r)[1:] for r in resample(df.repartition(5), goal).select(*columns).collect()}
    assert got == expected(docs, target)
    drawn = [i for i, v in got.items() if v[3]]
    assert np.mean([got[i][1] for i in drawn]) > np.mean([v[1] for v in got.values()])


def test_ties_repeated_rows_and_empty_tables(spark):
    rows = [(5, "a " * 20)] * 8 + [(None, "b " * 25), (6, "c " * 19)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = resample(df, df.limit(0).select("text"), share_percent=100)
    assert sorted(r.rank for r in got.where("rank is not null").collect()) == list(range(1, 10))
    assert got.where("doc_id = 6 and rank is null").count() == 1
    assert resample(df.limit(0), df).count() == 0
    assert got.where(F.col("doc_id").isNull() & F.col("score").isNotNull()).count() == 1
