"""Mixing sources to target weights: how often each document enters the training mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table
from txfeatures.llm.expressions import words
from txfeatures.llm.storage import checkpointed

WEIGHTS = (3.0, 1.0, 2.0)

#: A table of up to this many sources (a few MB) is sent to every executor.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words (0 for null)."""
    return F.size(words(text)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float) -> DataFrame:
    """Target size per source: a weighted share of the total, stopped at ``max_repeats`` times its own size.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in code-point order,
    null last, take ``weights`` in turn. What a stopped source cannot take is shared among the others
    by weight. That final state has one common level ``t`` with target = min(weight * t, cap). With
    sources ordered by cap / weight, the stopped ones come first, and t follows from running sums.
    """
    in_order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(in_order) - 1) % len(weights) + 1)
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    by_ratio = W.orderBy((F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(W.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(total_share))
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    free = F.when(level * F.col("weight") <= F.col("cap"), level)
    return (caps.withColumn("free", free).withColumn("level", F.max("free").over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, total_share: float = 1.5, max_repeats: float = 2.0,
                seed: int = 7) -> DataFrame:
    """``docs`` with ``mix``, a struct of ``size, source_size, target, copies``: how often the mix takes each row.

    A document of a source with repetition rate r = target / source size is taken floor(r) times, plus
    once more with probability r - floor(r), drawn from a hash of its id and ``seed``: reruns agree and
    no state is shared between tasks. Null texts have size 0; a null source is a source of its own; repeated
    rows are drawn alike; an empty table gives an empty mix. An input column named ``mix`` is replaced.
    """
    size = word_count(F.col(text_col))
    totals = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("source_size"))
    targets = checkpointed(source_targets(totals, weights, total_share, max_repeats))
    # Few sources go to every executor, so that the texts stay where they are.
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    targets = targets.select(F.col("source").alias("_mix_source"), F.struct("source_size", "target").alias("_mix_goal"))
    rate = F.when(F.col("_mix_goal.source_size") > 0, F.col("_mix_goal.target") / F.col("_mix_goal.source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    joined = docs.drop("mix").join(targets, F.col(source_col).eqNullSafe(F.col("_mix_source")))
    return (joined.withColumn("mix", F.struct(size.alias("size"), "_mix_goal.source_size", "_mix_goal.target", copies.alias("copies")))
            .drop("_mix_source", "_mix_goal"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, source target and words taken of every document."""
    mixed = mix_sources(raw_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
