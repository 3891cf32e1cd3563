"""Published artefacts, stable feature names, the full walk corpus and strict number parsing."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_double, parse_int
from marquee.operators.graph import arc_intervals, random_walks
from marquee.session import artefact_dir, materialize, temporary_tables
from marquee.sources.artefacts import latest_version, publish


def test_a_rerun_keeps_tables_already_handed_out(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    assert latest_version(spark, path) is None
    first = publish(spark.range(5), path)
    second = publish(spark.range(2), path)
    assert (first.count(), second.count()) == (5, 2)
    assert spark.read.parquet(latest_version(spark, path)).count() == 2


def test_a_failed_write_keeps_the_last_version(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    publish(spark.range(5), path)
    with pytest.raises(Exception):
        publish(spark.range(3).select(F.raise_error(F.lit("stopped")).alias("id")), path)
    assert spark.read.parquet(latest_version(spark, path)).count() == 5


def test_artefacts_lie_outside_the_folder_of_one_session(spark):
    folder = artefact_dir(spark, "job", "/data/dumps/")
    assert folder == artefact_dir(spark, "job", "/data/dumps")
    assert not folder.startswith(spark.sparkContext.getCheckpointDir())


def test_a_job_leaves_only_its_result(spark, scratch_dir):
    before = materialize(spark.range(4), "before")

    @temporary_tables()
    def job():
        halfway = materialize(spark.range(3), "halfway")
        return halfway.inputFiles(), materialize(halfway, "kept", keep=True), publish(halfway, f"{scratch_dir}/table")

    files, kept, result = job()
    assert files and not any(os.path.exists(urlparse(f).path) for f in files)
    assert (before.count(), kept.count(), result.count()) == (4, 3, 3)


def test_numbers_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("1999\n", "1999")], "a string, b string").select(
        parse_int("a"), parse_double("a"), parse_int("b"), parse_double("b")
    )
    assert tuple(row.first()) == (None, None, 1999, 1999.0)


def test_every_positive_weight_is_walked(spark):
    edges = spark.createDataFrame([("nm1", "tt1", 1e-9), ("nm2", "tt1", 1.0)], "nconst string, tconst string, leadness double")
    assert arc_intervals(edges).count() == 4
    walks = random_walks(spark, edges, walk_length=3)
    per_start = {r[0]: r[1] for r in walks.groupBy("start").count().collect()}
    assert per_start == {"nm1": 200, "nm2": 200, "tt1": 200}
    assert walks.where("start = 'nm1' AND size(path) = 3").count() == 200
