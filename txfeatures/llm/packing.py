"""Packing tokenized documents into training sequences of a fixed size with as little room left as possible.

Only the number of pieces of each length decides how sequences are filled (see ``length_patterns``), so the plan
is made once from a small histogram. Each piece then finds its place from its rank among the pieces of its
length: the plan says which ranks of a length go to which sequences and at what offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table
from txfeatures.llm.bpe import Vocabulary, read_definition
from txfeatures.llm.length_patterns import plan_sequences
from txfeatures.llm.storage import stored

#: The split rule that byte-level BPE vocabularies of this kind are published with.
SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_COLUMNS = ("piece", "start", "length", "ids")

_encoders: dict[int, object] = {}


def encoder(definition: str):
    """The worker's encoder for a tokenizer file, built once per process."""
    import tiktoken

    key = hash(definition)
    if key not in _encoders:
        vocab = Vocabulary(definition)
        added = set(vocab.added.values())
        ranks = {piece: i for i, piece in vocab.pieces.items() if i not in added}
        if any(a >= b for a, b in zip(vocab.merged, vocab.merged[1:])):
            raise ValueError("token ids must follow the order of the merges")
        _encoders.clear()
        _encoders[key] = tiktoken.Encoding("file", pat_str=SPLIT_RULE, mergeable_ranks=ranks, special_tokens=vocab.added)
    return _encoders[key]


def token_pieces(docs: DataFrame, text_col: str = "text", size: int = 2048, end_id: int = 0,
                 path: str | None = None) -> DataFrame:
    """The tokens of every text and ``end_id`` after them, in pieces of at most ``size``; one row per piece.

    Adds ``piece`` (from 0), ``start`` (tokens of the text before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit) in place of ``text_col``. Only longer texts are cut, so that all pieces but the first are full. A null
    or empty text is one piece with ``end_id`` alone. ``path`` names the tokenizer file. Repeated rows give repeated
    pieces; input columns named like new ones are replaced.
    """
    keep = [c for c in docs.columns if c not in (text_col, *PIECE_COLUMNS)]
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode_to_numpy
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            row, piece, start, length, ids = [], [], [], [], []
            for i, text in enumerate(batch.column(text_col)):
                tokens = encode(text.as_py() or "", allowed_special="all").astype("<u4", copy=False).tobytes() + end
                n = len(tokens) // 4
                cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i), piece.append(k), start.append(a), length.append(b - a), ids.append(tokens[4 * a:4 * b])
            columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
            whole = pa.Table.from_batches([batch.select(keep)]).take(pa.array(row, pa.int64())).combine_chunks() if keep else None
            own = [whole.column(c).combine_chunks() for c in keep]
            yield pa.RecordBatch.from_arrays([*own, *columns], [*keep, *PIECE_COLUMNS])

    types = dict(zip(PIECE_COLUMNS, ("int", "long", "long", "binary")))
    schema = docs.select(*keep, *[F.lit(None).cast(t).alias(c) for c, t in types.items()]).schema
    return docs.select(*keep, text_col).mapInArrow(run, schema)


def places(plan: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: one row per length and kind of sequence.

    Of the pieces of a ``length``, ranks from ``first`` (counted from 0) up to ``end`` go in turn to the sequences
    from ``sequence`` on, ``times`` of them; those of a second and later turn follow behind the first in the same sequences.
    """
    rows, used, sequence = [], {}, 0
    for content, times in plan:
        offset = 0
        for length, each in sorted(content.items(), reverse=True):
            first = used.get(length, 0)
            used[length] = first + each * times
            rows.append((length, first, used[length], sequence, times, offset))
            offset += each * length
        sequence += times
    return pd.DataFrame(rows, columns=["_length", "_first", "_end", "_sequence", "_times", "_offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, length_col: str = "length", size: int = 2048, spread: int = 64) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its sequence and its place there, without gaps from 0.

    No sequence is longer than ``size``; lengths outside 1 to ``size`` raise an error. Pieces of one length are
    ranked in ``spread`` groups by a hash of their row, so a very common length is no single task's work. The call
    stores ``pieces`` below the checkpoint folder, so pass narrow rows. Repeated rows take places of their own.
    """
    spark, names = pieces.sparkSession, pieces.columns
    kept = stored(pieces.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(spread)).cast("int")), "pieces")
    groups = kept.groupBy(F.col(length_col).alias("_own_length"), F.col("_group").alias("_own_group")).agg(F.count("*").alias("_n"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in groups.groupBy("_own_length").agg(F.sum("_n")).collect():  # one row per length at most
        if length is None or not 0 < length <= size:
            raise ValueError(f"a piece of length {length} does not fit sequences of {size}")
        counts[length] = n
    if not counts.any():
        return pieces.limit(0).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    before = W.partitionBy("_own_length").orderBy("_own_group").rowsBetween(W.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    table = F.broadcast(spark.createDataFrame(places(plan_sequences(counts))))  # its size depends on ``size`` alone
    own = W.partitionBy(length_col, "_group").orderBy(*names)
    ranked = (kept.withColumn("_rank", F.row_number().over(own) - 1)
              .join(F.broadcast(groups), (F.col(length_col) == F.col("_own_length")) & (F.col("_group") == F.col("_own_group")))
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    turn = F.expr("(_rank - _first) div _times")
    return (ranked.join(table, (F.col(length_col) == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")))
            .select(*names, (F.col("_sequence") + (F.col("_rank") - F.col("_first")) % F.col("_times")).alias("sequence_id"),
                    (F.col("_offset") + turn * F.col("_length")).alias("offset")))


def join_sequences(packed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """The sequences themselves: ``sequence_id``, the ids of its pieces in order, and the number of pieces."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct("offset", ids_col))), lambda x: F.hex(x[ids_col]))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts, "")).alias(ids_col), F.count("*").alias("pieces"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = token_pieces(raw_table(spark, base_dir, "documents").select("doc_id", "text"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
