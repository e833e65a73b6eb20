"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary file is read once and sent to the executors (its size is fixed). Each
distinct word is merged once per worker; a text is then a run of look-ups.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table

#: Code points up to here, and general punctuation, are of the same class in every Unicode version.
LAST_SETTLED = 0x557
SETTLED = re.compile("[\u0000-՗ -⁯]*")


def settled_pattern() -> str:
    """The published split rule of byte-level BPE, for texts of settled characters.

    A text is cut into runs of letters, of digits and of other signs, each with one space before it
    if there is one, into common English endings after an apostrophe, and into white space.
    """
    chars = [chr(c) for c in (*range(LAST_SETTLED + 1), *range(0x2000, 0x2070))]
    letters = "".join(re.escape(c) for c in chars if c.isalpha())
    digits = "".join(re.escape(c) for c in chars if c.isnumeric())
    spaces = "".join(re.escape(c) for c in chars if c.isspace() and not "\x1c" <= c <= "\x1f")
    return (f" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{digits}]+| ?[^{letters}{digits}{spaces}]+"
            f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


SHORT_WORD = 64
MAX_CACHED_WORDS = 400_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take code points from 256 up in order.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary(dict):
    """Maps a word to its ids (int32 bytes), merging words not seen before."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model, to_byte = spec["model"], byte_alphabet()
        if model["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that absorb white space are not supported")
        ids = model["vocab"]
        self.first = array("i", [0] * 256)
        for char, byte in to_byte.items():
            self.first[byte] = ids[char]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(pairs)}
        self.merged = [new for _, _, new in pairs]
        self.pieces = {i: bytes(to_byte[c] for c in token) for token, i in ids.items() if all(c in to_byte for c in token)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces |= {i: content.encode() for content, i in self.added.items()}
        by_length = sorted(self.added, key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, by_length)) + ")").split if by_length else lambda text: [text]
        self.split = re.compile(settled_pattern()).findall
        self.definition = definition

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        parts = [self.first[b] for b in word.encode()]
        ids = array("i", self.merge_short(parts) if len(parts) <= SHORT_WORD else self.merge_long(parts)).tobytes()
        if len(word) <= SHORT_WORD:
            self[word] = ids
        return ids

    def merge_short(self, parts: list[int]) -> list[int]:
        """Merge by scanning the ranks of adjacent parts for the least, leftmost first."""
        get, merged, none = self.ranks.get, self.merged, len(self.merged)
        ranks = [get(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i] = merged[best]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = get((parts[i], parts[i + 1]), none)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges from a heap over linked parts, for words too long to rescan."""
        n, get = len(parts), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (rank := get((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (rank, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def words(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return self.split(text)
        from tokenizers import pre_tokenizers

        splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as int32 bytes; added tokens in the text get their own ids."""
        out = []
        for i, piece in enumerate(self.cut(text)):
            if i % 2:
                out.append(array("i", [self.added[piece]]).tobytes())
            elif piece:
                out.extend(map(self.__getitem__, self.words(piece)))
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[int, Vocabulary] = {}


def vocabulary(shared) -> Vocabulary:
    """The worker's vocabulary, built once per process."""
    key = hash(shared.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(shared.value)
    return _loaded[key]


def read_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "ids", path: str | None = None) -> DataFrame:
    """``docs`` with ``text_col`` replaced by the array ``ids_col`` of its token ids.

    A null text is encoded as an empty one (no ids). Rows keep their other columns; repeated rows
    give repeated results and an empty table an empty one. An input column named ``ids_col`` is replaced.
    """
    keep = [c for c in docs.columns if c not in (text_col, ids_col)]
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared)
        for batch in batches:
            encoded = [vocab.encode(text.as_py() or "") for text in batch.column(text_col)]
            ends = np.cumsum([0] + [len(x) // 4 for x in encoded], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], ids], [*keep, ids_col])

    schema = docs.select(*keep, F.array().cast("array<int>").alias(ids_col)).schema
    return docs.select(*keep, text_col).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ids_col: str = "ids", text_col: str = "text", path: str | None = None) -> DataFrame:
    """``encoded`` with the text of ``ids_col`` added as ``text_col``; null ids give an empty text."""
    keep = [c for c in encoded.columns if c != text_col]
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared)
        for batch in batches:
            texts = pa.array([vocab.decode(ids.as_py() or []) for ids in batch.column(ids_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], texts], [*keep, text_col])

    schema = encoded.select(*keep, F.lit("").cast("string").alias(text_col)).schema
    return encoded.select(*keep).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = raw_table(spark, base_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs), text_col="decoded")
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
