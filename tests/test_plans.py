"""Physical-plan shape: built-in expressions only, no Cartesian products, bounded windows.

A hot key can hold a large share of all credits, so per-person windows must be limited
(top-k) before their shuffle, and nothing may fall back to Python row evaluation.
"""

from __future__ import annotations

import re

import pytest

from helpers import data_dir
from marquee.config import CREATIVE_ROLES
from marquee.operators.credits import creative_credits
from marquee.plans import base, picks, queries
from marquee.sources.dumps import read_dumps


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["heuristic_top4", "top_k_titles", "hit_counts"])
def test_top_k_is_limited_before_the_shuffle(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "row_number(), 4, Partial" in plan
    assert "row_number(), 4, Final" in plan


def test_filters_and_columns_reach_the_credit_scan(spark):
    df = queries.creative_credits(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<tconst:string,ordering:string,nconst:string,category:string>" in plan
    assert "PushedFilters: [In(category" in plan


@pytest.mark.parametrize("table", ["_modeling_base", "_modeling_table"])
def test_labelled_tables_read_the_credits_once(spark, table):
    # Everything after the first aggregation reads what that wrote.
    df = getattr(queries, table)(read_dumps(spark, data_dir("sf0.001")))
    assert not any("title_principals" in file for file in df.inputFiles())


def test_labelled_pairs_are_built_once(spark):
    d = read_dumps(spark, data_dir("sf0.001"))
    pairs = base.labelled_pairs(base.credit_groups(creative_credits(d.principals, CREATIVE_ROLES)), d.names, d.titles)
    assert all("/labelled_pairs/" in file for file in pairs.inputFiles())


@pytest.fixture()
def without_broadcasts(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "1000"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_credits_are_dealt_by_title_only_before_the_pairs_are_written(spark, without_broadcasts):
    plan = _plan(queries._modeling_base(read_dumps(spark, data_dir("sf0.001"))))
    assert "hashpartitioning(nconst" in plan
    assert "hashpartitioning(tconst" not in plan


def test_candidates_meet_titles_and_lists_before_they_are_written(spark, without_broadcasts):
    plan = _plan(queries._modeling_table(read_dumps(spark, data_dir("sf0.001"))))
    assert "hashpartitioning" not in plan


def test_pairs_to_pick_from_are_not_written_twice(spark):
    d = read_dumps(spark, data_dir("sf0.001"))
    pairs = picks.credited_pairs(d.names, d.titles, d.ratings, d.principals)
    assert any("title_principals" in file for file in pairs.inputFiles())
    assert "Window" not in _plan(pairs)
