"""The corpus operators applied to the tables of a folder, each returning its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    concatenation,
    importance_resampling,
    lexical_search,
    main_text,
    mixing,
    near_duplicates,
    nearest_neighbours,
    packing,
    quality_classifier,
    quality_rules,
    repeated_text,
    secret_scan,
)
from marquee.session import materialize


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept out of every fit, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from two thirds of the labels."""
    docs = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out())
    scores = quality_classifier.score(docs, quality_classifier.fit(docs, labels))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document and whether it passes the quality rules."""
    ledger = quality_rules.ledger(_read(spark, folder, "documents"))
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("failed").bitwiseAND(F.lit(quality_rules.mask(quality_rules.POLICIES["base"]))) != 0).alias(
            "base_failed"
        ),
        "kept",
        "failed",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack(packing.pieces(_read(spark, folder, "documents"), tokenizer_path()))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per pattern and all spans."""
    docs = _read(spark, folder, "documents")
    scanned = materialize(secret_scan.scan(docs).select("doc_id", "base", "tested"), "scanned")
    found = secret_scan.with_spans(scanned, secret_scan.secret_bins(scanned))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in secret_scan.PATTERNS],
        F.sha2(secret_scan.listed(F.col("base")), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mix = mixing.mix(_read(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.extract(_read(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth vector, by inner product."""
    vectors = _read(spark, folder, "embeddings")
    return nearest_neighbours.search(vectors, F.col("vec_id") % 20 == 0)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one of it to keep."""
    return near_duplicates.group_duplicates(_read(spark, folder, "documents"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when every repeated string of 400 bytes goes."""
    left = repeated_text.remove_repeats(_read(spark, folder, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and its rank if it is drawn."""
    drawn = importance_resampling.resample(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return lexical_search.search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def concatenated_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies when all are laid end to end and cut every 2048 tokens."""
    return concatenation.pack(_read(spark, folder, "documents"), tokenizer_path())
