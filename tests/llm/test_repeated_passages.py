"""Repeated passages against brute force; the FM-index against a direct search."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from txfeatures.llm import repeated_passages
from txfeatures.llm.fm_index import FMIndex, WaveletTree


def brute_force(rows, size):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k:k + size]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k:k + size])] < i for j in range(size)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def corpus(size):
    rng = random.Random(8)
    new = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, other = new(size + 12), new(3 * size)
    texts = [None, "", " ", "one two", " ".join(new(size)), "same " * (3 * size), "same " * (2 * size), "Same " * (2 * size)]
    for _ in range(80):
        texts.append(" ".join([*new(rng.randrange(60)), *passage, *new(rng.randrange(60))]))
        k, n = rng.randrange(2 * size), rng.randrange(size // 2, 2 * size)
        texts.append("\t ".join([*new(rng.randrange(30)), *other[k:k + n], *new(rng.randrange(3)), *other[:n]]))
    texts += [" ".join(other)] * 6 + [" ".join(new(20_000) + other), " ".join(other), "é " + " ".join(passage[:size])]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size, segments, shard_words", [(50, 2000, 10 ** 6), (50, 5, 2000), (50, 1, 2000), (12, 40, 3000)])
def test_removed_passages_equal_brute_force(spark, monkeypatch, size, segments, shard_words):
    monkeypatch.setattr(repeated_passages, "ANCHOR_SEGMENTS", segments)
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", shard_words)
    rows = corpus(size)
    rows += rows[:4]
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, start long, spans string")
    got = repeated_passages.remove_repeated_passages(df, size=size).collect()
    want = brute_force(rows, size)
    assert sorted(tuple(r) for r in got) == sorted((i, *want[i]) for i, _ in rows)
    assert sum(r.n_removed for r in got) > 1000


@pytest.mark.parametrize("size", [5, 8, 9, 12, 50])
def test_longer_anchors_tell_windows_apart_alike_in_every_text(size):
    rng = np.random.default_rng(size)
    shared = rng.integers(1, 1 << 60, 2 * size).astype(np.uint64)
    texts = [np.concatenate([rng.integers(1, 1 << 60, n).astype(np.uint64), shared, shared[:n]]) for n in (0, 3, size)]
    for level in range(1, 8):
        seen = {}
        for words in texts:
            for k, anchor in enumerate(repeated_passages.passage_hashes(words, size, level)):
                seen.setdefault(words[k:k + size].tobytes(), set()).add(int(anchor))
        assert all(len(anchors) == 1 for anchors in seen.values())
        if level >= 6:
            assert len({min(anchors) for anchors in seen.values()}) == len(seen)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated_passages(df).count() == 0


def test_wavelet_tree_counts():
    symbols = np.random.default_rng(1).integers(0, 37, 1000)
    tree = WaveletTree(symbols)
    for s in range(38):
        ends = np.array([0, 1, 63, 64, 65, 500, 1000])
        assert tree.rank(np.full(7, s), ends).tolist() == [int((symbols[:e] == s).sum()) for e in ends]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 8])
def test_index_finds_the_least_owner_of_every_window(size):
    rng = np.random.default_rng(size)
    sequences = [rng.integers(0, 3, rng.integers(0, 40)).astype(np.uint64) for _ in range(30)]
    owners = rng.permutation(30)
    got = FMIndex(sequences, owners, size).least_owners()
    windows = [[s[k:k + size].tobytes() for k in range(len(s) - size + 1)] for s in sequences]
    for own, found in zip(windows, got):
        assert found.tolist() == [min(o for o, w in zip(owners, windows) if x in w) for x in own]
