"""The whole corpus pipeline, and every operator on tables without rows, on small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import main_text, near_duplicates, nearest_neighbours, preferences, repeated_text, secret_scan

# A made-up credential.
KEY = "AKIA" + "Q7ZK2M9XW4RT8B3V"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of three sources with bad ones, near copies, credentials and odd rows."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(3, 7)))
    rows = []
    for i in range(240):
        text = " ".join(word() for _ in range(draw.randint(60, 120)))
        rows.append((i, "abc"[i % 3], text.replace(" ", " *** ") if i % 4 == 0 else text, int(i % 4 > 0)))
    good = [r for r in rows if r[3]]
    rows += [(1000 + i, s, t + " one more", 1) for i, s, t, _ in good[:20]]
    rows += [(2000 + i, s, t[: len(t) // 2] + f" {KEY} " + word() * 9, 1) for i, s, t, _ in good[20:40]]
    rows += [(3000, None, None, None), (3001, "a", "", None), good[5], good[5]]
    path = str(tmp_path_factory.mktemp("corpus"))
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, quality int")
    docs = table.select("doc_id", "source", "text", F.length("text").cast("long").alias("n_chars"))
    docs.write.parquet(f"{path}/documents.parquet")
    table.select("doc_id", "quality").where("quality IS NOT NULL").distinct().write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
        kept[name] = docs
        assert name == "packing" or docs.columns == columns
    ids = {name: {r[0] for r in t.select("doc_id").collect()} for name, t in kept.items()}
    bad = set(range(0, 240, 4))
    assert len(ids["quality"] & bad) < 5 and len(ids["quality"] - bad) > 200
    copies = {i for i in ids["quality"] if 1000 <= i < 2000 and i - 1000 in ids["quality"]}
    assert copies and not copies & ids["near_duplicates"]
    assert kept["quality"].count() > len(ids["quality"]) and kept["near_duplicates"].count() == len(ids["near_duplicates"])
    assert ids["secrets"] == ids["near_duplicates"]
    assert kept["near_duplicates"].where(F.col("text").contains(KEY)).count() > 10
    assert kept["secrets"].where(F.col("text").contains(KEY)).count() == 0
    assert ids["packing"] == ids["mixing"] <= ids["secrets"]


def test_mixing_keeps_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a", "one two"), (1, "a", "three four")], "doc_id long, source string, text string")
    assert corpus_pipeline.mix_sources(spark, docs, "").where("doc_id IS NULL").count() > 0


def test_a_run_returns_the_last_stage(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    taken = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert taken.count() > 0 and taken.where("n <> end OR n > 4096").count() == 0


def test_operators_accept_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    turns = spark.createDataFrame([], "pair_id long, turn int, role string, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        near_duplicates.group_duplicates(docs),
        repeated_text.remove_repeats(docs),
        secret_scan.without_secrets(docs),
        nearest_neighbours.search(vectors, F.col("vec_id") % 20 == 0),
        preferences.format_pairs(turns, turns),
        main_text.extract(pages),
    ):
        assert result.count() == 0
