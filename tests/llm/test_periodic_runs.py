"""Periodic runs against a direct search over all periods and places."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from txfeatures.llm.periodic_runs import find_runs, run_report, with_runs


def all_runs(words, min_words=24, min_periods=3):
    """Every maximal stretch with period q whose smallest period is q, by trying each q."""
    found, n = [], len(words)
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            part = words[i:i + length]
            if length >= max(min_words, min_periods * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_text(rng):
    words = [str(rng.randint(0, rng.choice([1, 3, 30]))) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 4)):
        unit = [rng.choice("abcd") for _ in range(rng.randint(1, 12))]
        words += (unit * 9)[:rng.randint(5, 80)] + [rng.choice("abcdz") for _ in range(rng.randint(0, 3))]
    return words


def test_finds_every_run_of_random_texts():
    rng, seen = random.Random(3), 0
    for _ in range(600):
        words = random_text(rng)
        want = all_runs(words)
        assert find_runs(words) == want
        seen += len(want)
    assert seen > 500


@pytest.mark.parametrize("min_words, min_periods", [(1, 3), (10, 4), (40, 5)])
def test_other_thresholds(min_words, min_periods):
    rng = random.Random(min_words)
    for _ in range(100):
        words = random_text(rng)
        assert find_runs(words, min_words, min_periods) == all_runs(words, min_words, min_periods)


def test_runs_inside_runs_and_long_texts():
    inner = (["a"] * 30 + ["b"]) * 4
    assert find_runs(inner) == all_runs(inner) != []
    rng = random.Random(1)
    long = [str(rng.randint(0, 5000)) for _ in range(300_000)]
    long[1000:1000] = long[:1000] * 3
    assert find_runs(long) == [(0, 4000, 1000)]
    assert find_runs(["x"] * 500_000) == [(0, 500_000, 1)]


def test_report_of_odd_rows(spark):
    loop = "x y\tz " * 10
    rows = [(1, loop, "r"), (1, loop, "r"), (2, None, None), (3, "", ""), (4, " \n\t", ""), (None, "one two three", ""),
            (5, "a " * 30 + "- " + "b " * 30, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in run_report(df).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert run_report(df).count() == 7 and run_report(df.limit(0)).count() == 0
    assert tuple(got[1]) == (1, 1, 0, 30, 3, 10_000, digest("0,30,3\n"), digest("x y z"))
    assert tuple(got[5]) == (5, 2, 0, 30, 1, 30_000, digest("0,30,1\n31,30,1\n"), digest("a - b"))
    for i in (2, 3, 4):
        assert tuple(got[i]) == (i, 0, None, None, None, None, digest(""), digest(""))
    assert got[None].collapsed_sha256 == digest("one two three")
    assert with_runs(df).columns == ["doc_id", "runs", "collapsed"]


def test_strongest_run_is_chosen_exactly(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(random_text(rng))) for i in range(150)]
    for r in run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        runs = all_runs(rows[r.doc_id][1].split())
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None)
        assert (r.start, r.length, r.period) == (best or (None,) * 3)
        assert r.n_runs == len(runs)
        assert r.exponent_milli == (1000 * best[1] // best[2] if best else None)
