"""The text pipeline: from raw documents to token ids of the training mix.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which ``run`` stores as Parquet and reads
again for the next one. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table
from txfeatures.llm import bpe, language_id, near_duplicates, secrets, source_mix
from txfeatures.llm.storage import stored

#: Texts whose language is less certain than this are no running text in any learned language.
LEAST_CERTAINTY = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without a recognised language (null, without letters, or very uncertain); fill in null ``lang``.

    If no text has a label to learn from, nothing can be judged and all texts with a letter stay.
    """
    model = language_id.fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict_languages(docs, model, pred_col="_lang", score_col="_certainty")
    kept = found.where((F.col("_lang") != language_id.UNKNOWN) & (F.col("_certainty") >= LEAST_CERTAINTY))
    return kept.withColumn("lang", F.coalesce("lang", "_lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group.

    Documents are told apart by id and text together. Those without an id are compared like all others and
    come last in their group. Different texts with the same id are judged one by one, and rows that repeat both
    id and text count once.
    """
    key = F.xxhash64("doc_id", "text").alias("id")
    groups = near_duplicates.group_near_duplicates(docs.select(key, "text"), id_col="id")
    members = groups.groupBy("id").agg(F.min("component_id").alias("component"), F.count("*").alias("copies"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "id")
    first = (members.join(docs.select(key, "doc_id").distinct(), "id")
             .groupBy("component").agg(F.min_by(F.struct("id", "copies"), order).alias("first")).select("first.*"))
    first = stored(first, "kept-ids")
    kept = near_duplicates.texts_of(docs.select(key, F.struct(*docs.columns).alias("doc")), first.select("id"))
    repeated = first.where("copies > 1").limit(1).count() > 0
    return (kept.dropDuplicates(["id"]) if repeated else kept).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; ``n_chars`` follows the new text."""
    text = secrets.redacted(F.col("text"), secrets.secret_spans(F.col("text"))["all"])
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Emit each document as often as the target weights of its source ask for."""
    mixed = source_mix.mix_sources(docs).where("mix.copies > 0")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document of the mix, in place of its text."""
    return bpe.encode_texts(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table; returns the stored result of the last."""
    docs = raw_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
