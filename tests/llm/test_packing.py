"""Packing: every token in exactly one place, few sequences, and ids as the tokenizers library gives them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txfeatures.llm.length_patterns import plan_sequences
from txfeatures.llm.packing import join_sequences, pack_pieces, token_pieces


def test_plans_hold_all_pieces_in_few_sequences():
    rng = np.random.default_rng(6)
    for top, many in ((2048, 40_000), (2048, 4_000_000), (300, 20_000), (1100, 5000), (30, 9)):
        lengths = np.minimum(rng.lognormal(np.log(top / 3), 0.9, 3000).astype(int) + 1, top)
        counts = np.bincount(lengths, minlength=2049) * (many // 3000 + 1)
        plan = plan_sequences(counts)
        held = np.zeros(2049, np.int64)
        for content, times in plan:
            assert times > 0 and sum(n * k for n, k in content.items()) <= 2048
            for n, k in content.items():
                held[n] += k * times
        assert held.tolist() == counts.tolist()
        least = -(-int(counts @ np.arange(2049)) // 2048)
        assert sum(times for _, times in plan) <= 1.01 * max(least, counts[1025:].sum()) + 1


def test_small_histograms():
    of = lambda *lengths: np.bincount(lengths, minlength=11)
    assert sum(n for _, n in plan_sequences(of(10, 10))) == 2
    assert sum(n for _, n in plan_sequences(of(6, 4, 5, 5, 3, 3, 4))) == 3
    assert sum(n for _, n in plan_sequences(of(*[1] * 10))) == 1
    assert plan_sequences(of(7)) == [({7: 1}, 1)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = ["the", "Ärger", "don't", "  ", "\n\n", "東京", "x1y2", "<|endoftext|>", "😀", "...", "  ", "ab" * 40, "\t"]
    made = ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(0, 80))) for _ in range(250)]
    return made + [None, "", " " * 5000, "go " * 7000, "a" * 9000, *["same text"] * 40]


def test_every_token_has_one_place(spark, texts):
    from tokenizers import Tokenizer

    rows = [(i % 290, t, "x", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(4)
    size = 256
    pieces = token_pieces(df, size=size)
    packed = pack_pieces(pieces, size=size)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    got = packed.toPandas()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted((i, own.encode(t or "", add_special_tokens=False).ids + [0]) for i, t, *_ in rows)
    whole = []
    for i, part in got.sort_values(["doc_id", "piece", "start"]).groupby("doc_id"):
        if len(set(part.start)) == len(part):  # an id with one text
            whole.append((i, np.frombuffer(b"".join(part.ids), "<u4").tolist()))
            assert part.length.iloc[1:].eq(size).all()
    single = [x for x in want if [w[0] for w in want].count(x[0]) == 1]
    assert [x for x in whole if x in single] == single
    assert got.length.sum() == sum(len(ids) for _, ids in want)
    for _, part in got.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum().tolist()[:-1]]
        assert part.length.sum() <= size
    assert got.sequence_id.nunique() <= 1.02 * got.length.sum() / size + 1
    joined = {r.sequence_id: bytes(r.ids) for r in join_sequences(packed).collect()}
    first = got[got.sequence_id == 0].sort_values("offset")
    assert joined[0] == b"".join(first.ids) and len(joined) == got.sequence_id.nunique()


def test_empty_table_and_impossible_lengths(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert pack_pieces(token_pieces(df.limit(0))).count() == 0
    with pytest.raises(ValueError, match="length 4"):
        pack_pieces(token_pieces(df), size=3)
    with pytest.raises(ValueError, match="None"):
        pack_pieces(df.select("doc_id", F.lit(None).cast("long").alias("length")))
