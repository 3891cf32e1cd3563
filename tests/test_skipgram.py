"""Node vectors trained in blocks: coverage, separation and taking up a stopped run."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from marquee.sources.artefacts import KEPT_VERSIONS, input_version, publish


def _walks(spark):
    # Made-up walks in two groups of nodes that never meet.
    draw = np.random.default_rng(3)
    rows = [([f"{group}{k}" for k in draw.integers(0, 12, 10)],) for group in "ab" for _ in range(300)]
    return spark.createDataFrame([*rows, (["alone"],)], "path array<string>")


def test_old_versions_expire(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    tables = [publish(spark.range(k), path) for k in range(10)]
    assert len(os.listdir(path)) == KEPT_VERSIONS
    assert [t.count() for t in tables[-KEPT_VERSIONS:]] == [7, 8, 9]


def test_changed_input_has_another_version(spark, scratch_dir):
    path = f"{scratch_dir}/input"
    spark.range(3).write.parquet(path)
    before = input_version(spark, path)
    assert before == input_version(spark, path)
    spark.range(4).write.mode("overwrite").parquet(path)
    assert before != input_version(spark, path)
