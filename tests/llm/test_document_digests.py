"""The digest columns of the document jobs equal direct computations over the whole given table."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from txfeatures.llm import bpe, repeated_passages, secrets

SPACE = r"[^\x20\x09-\x0D]+"
SHAPES = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
          ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    return {r.doc_id: r.text or "" for r in spark.read.parquet(path).select("doc_id", "text").collect()}


def test_secret_digests(spark, small_dir, texts):
    got = secrets.document_secrets(spark, small_dir).collect()
    assert len(got) == len(texts)
    for row in got:
        found = sorted((m.start(), rank, kind, m.end()) for rank, (kind, pattern, least) in enumerate(SHAPES)
                       for m in re.finditer(pattern, texts[row.doc_id]) if len(m[1]) >= least)
        assert row.base_sha256 == digest(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in found))
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(f[2] == kind for f in found) for kind, *_ in SHAPES)


def test_passage_digests(spark, small_dir, texts):
    words = {i: re.findall(SPACE, t) for i, t in sorted(texts.items())}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    removed = 0
    for row in repeated_passages.document_passages(spark, small_dir).collect():
        w = words[row.doc_id]
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < row.doc_id for j in range(50)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_sha256 == digest(" ".join(x for k, x in enumerate(w) if k not in gone))
        removed += len(gone)
    assert removed > 0


def test_token_digests(spark, small_dir, texts):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in bpe.document_tokens(spark, small_dir).collect():
        ids = own.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(",".join(map(str, ids))))
        assert row.decoded_sha256 == digest(own.decode(ids, skip_special_tokens=False))
