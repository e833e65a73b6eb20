"""Near-duplicate groups and connected components against brute force on built texts."""

from __future__ import annotations

import random
import re

import pytest

from txfeatures.llm import near_duplicates
from txfeatures.operators.components import smallest_reachable


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = sorted(sets)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = roots(ids, links)
    return sorted((i, len(sets[i]), found[i]) for i, _ in rows)


def varied(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        k = rng.randrange(len(words))
        words[k:k + rng.choice([0, 1])] = [f"x{rng.random()}"] * rng.choice([0, 1, 1])
    return " ".join(words)


def corpus():
    rng = random.Random(11)
    word = lambda: "w" + str(rng.randrange(3000))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n", "a", "A", "a b", "a b c d e", "A b  c\nd E", "É a b c d", "é a b c d", "a b c d e f"]
    base = [word() for _ in range(150)]
    texts += [varied(base, rng.choice([0, 1, 2, 4, 6, 9, 14]), rng) for _ in range(250)]  # one large group of near copies
    texts += [" ".join(base)] * 40
    for _ in range(60):
        own = [word() for _ in range(rng.randrange(6, 220))]
        texts += [varied(own, rng.randrange(12), rng) for _ in range(rng.randrange(1, 4))]
    texts += [" ".join([*[word() for _ in range(rng.randrange(5, 90))], *passage]) for _ in range(120)]  # a common passage
    texts.append(" ".join(word() for _ in range(30_000)))
    texts.append(texts[-1] + " more words at the end of a very long text")
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("frequent, tile", [(30, 512), (3, 32)])
def test_groups_equal_brute_force(spark, monkeypatch, frequent, tile):
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    rows = corpus()
    rows += rows[:5]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, cls long, hub long")
    got = near_duplicates.group_near_duplicates(df).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.group_near_duplicates(df).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    chain = [(k, k + 1) for k in range(100, 180)]
    edges = [*chain, *[(500, 501 + k) for k in range(50)], (3, 3), (7, 5), (5, 9), (9, 7), *[(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)]]
    got = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    assert got == {n: r for n, r in roots(sorted({n for e in edges for n in e}), edges).items() if n in nodes}
