"""From raw documents to packed training sequences.

Each stage takes what the one before kept: documents of low quality go, one of each group of
near-duplicates stays, secrets are masked, sources are repeated or thinned towards their target
weights, and what remains is packed into sequences of 4096 tokens.

``run(spark, folder)`` reads ``documents.parquet`` and ``labels.parquet`` from ``folder``. Every
stage is written under the session's checkpoint folder before the next reads it, so a lost
executor costs at most the tasks of one stage.

Defined results: an empty table stays empty, unless there are no labels to learn from; of rows with
one ``doc_id`` and one text, one stays; other rows that repeat a ``doc_id``, null included, are one
document when sources are mixed, repeated or left out together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import mixing, near_duplicates, packing, quality_classifier, secret_scan
from marquee.llm.jobs import held_out, tokenizer_path
from marquee.session import materialize, temporary_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.keep_good(docs, quality_classifier.fit(docs, labels.where(~held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, and a repeated row once."""
    copies = near_duplicates.group_duplicates(docs).where("NOT kept").select("doc_id")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    left = docs.join(copies.hint("merge"), "doc_id", "left_anti").withColumn("_repeat", F.row_number().over(same))
    return left.where("_repeat = 1").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of words."""
    times = mixing.mix(docs).groupBy("doc_id").agg(F.max("times").alias("times"))
    taken = times.where("times > 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("_turn"))
    taken = taken.withColumnRenamed("doc_id", "_taken").hint("merge")
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack(packing.pieces(docs, tokenizer_path()))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        with temporary_tables():
            docs = materialize(stage(spark, docs, folder), name, keep=True)
    return docs
