"""Sinks, checked loads and the vector cache: round trips and refusals."""

from __future__ import annotations

import os

import pytest
from marquee.sources.artefacts import checked_scan, metrics_json_sink, parquet_sink, read_metrics
from marquee.sources.dumps import typed_table


def test_parquet_sink_overwrites_and_counts(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table.parquet")
    assert parquet_sink(spark.range(10), path) == 10
    assert parquet_sink(spark.range(3), path) == 3
    assert spark.read.parquet(path).count() == 3


def test_metrics_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "metrics.json")
    record = spark.createDataFrame(
        [(7, 2, 0.375, 0.45)], "n_rows bigint, n_actors bigint, accuracy_at_4 double, mean_jaccard_at_4 double"
    )
    metrics_json_sink(record, path)
    metrics_json_sink(record, path)
    rows = read_metrics(spark, path).collect()
    assert len(rows) == 1
    assert rows[0].asDict() == {"n_rows": 7, "n_actors": 2, "accuracy_at_4": 0.375, "mean_jaccard_at_4": 0.45}


def test_checked_scan_names_every_missing_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "base.parquet")
    spark.createDataFrame([("nm1", "tt1", 1)], "nconst string, tconst string, label int").write.parquet(path)
    with pytest.raises(ValueError) as err:
        checked_scan(spark, path)
    message = str(err.value)
    for column in ("primaryTitle", "titleType", "startYear", "genres", "min_ordering", "same_job_count_on_title"):
        assert column in message
    assert "nconst" not in message.split(":", 1)[1]


def test_typed_table_parses_only_plain_numbers(spark):
    # Made-up dump rows with the kinds of dirt the dumps carry.
    raw = spark.createDataFrame(
        [("tt1", "A", "movie", "1999", "Drama"), ("tt2", "B", "movie", "1999.0", None), ("tt3", "C", "Movie", "????", "")],
        "tconst string, primaryTitle string, titleType string, startYear string, genres string",
    )
    rows = {r["tconst"]: r for r in typed_table(raw, "title_basics").collect()}
    assert rows["tt1"]["startYear"] == 1999
    assert rows["tt2"]["startYear"] is None and rows["tt3"]["startYear"] is None
    ratings = spark.createDataFrame(
        [("tt1", "7.5", "12"), ("tt2", "NaN", "x"), ("tt3", "", "99999999999")],
        "tconst string, averageRating string, numVotes string",
    )
    parsed = {r["tconst"]: r for r in typed_table(ratings, "title_ratings").collect()}
    assert parsed["tt1"]["averageRating"] == 7.5 and parsed["tt1"]["numVotes"] == 12
    assert parsed["tt2"]["averageRating"] is None and parsed["tt2"]["numVotes"] is None
    assert parsed["tt3"]["averageRating"] is None and parsed["tt3"]["numVotes"] == 99999999999


def test_typed_table_refuses_missing_columns(spark):
    raw = spark.createDataFrame([("tt1",)], "tconst string")
    with pytest.raises(ValueError, match="averageRating, numVotes"):
        typed_table(raw, "title_ratings")


def _vectors(spark, rows, schema):
    return spark.createDataFrame(rows, schema)
