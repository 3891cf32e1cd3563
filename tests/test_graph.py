"""Random walks follow the graph's arcs and weights, are repeatable, and feed skip-gram."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from marquee.operators.graph import (
    arc_intervals,
    graph_adjacency,
    graph_vertices,
    random_walks,
)
from marquee.session import checkpoint_dir


def _edges(spark):
    # Made-up bipartite graph: one hub person, two small casts, a zero-weight edge and a lone edge.
    rows = [
        ("p_hub", "t1", 1.0),
        ("p_hub", "t2", 0.5),
        ("p_hub", "t3", 0.25),
        ("p_a", "t1", 1.0),
        ("p_b", "t1", 0.5),
        ("p_c", "t2", 1.0),
        ("p_d", "t3", 0.0),
        ("p_e", "t9", 1.0),
        ("p_z", "t_zero", 0.0),
    ]
    return spark.createDataFrame(rows, "nconst string, tconst string, leadness double")


def _arc_set(edges):
    return {(r["src"], r["dst"]) for r in graph_adjacency(edges).where(F.col("weight") > 0).collect()}


def test_intervals_tile_each_source_range(spark):
    edges = _edges(spark)
    arcs = arc_intervals(edges, chunks=3).collect()
    by_src = {}
    for a in arcs:
        by_src.setdefault(a["src"], []).append(a)
    for src, items in by_src.items():
        items.sort(key=lambda a: a["lo"])
        assert items[0]["lo"] == 0
        for left, right in zip(items, items[1:]):
            assert left["hi"] == right["lo"]
        assert items[-1]["hi"] == items[0]["total"]
        for a in items:
            assert a["hi"] - a["lo"] == a["w"] > 0


@pytest.mark.parametrize("p,q", [(1.0, 1.0), (0.5, 2.0)])
def test_every_step_is_an_arc(spark, p, q):
    edges = _edges(spark)
    arcs = _arc_set(edges)
    walks = random_walks(spark, edges, num_walks=5, walk_length=6, p=p, q=q, seed=3).collect()
    vertices = {r["id"] for r in graph_vertices(edges).collect()}
    assert {r["start"] for r in walks} == vertices
    assert len(walks) == 5 * len(vertices)
    for w in walks:
        path = w["path"]
        assert path[0] == w["start"]
        for a, b in zip(path, path[1:]):
            assert (a, b) in arcs
        if w["start"] in ("p_z", "t_zero", "p_d"):
            assert len(path) == 1
        else:
            assert len(path) == 6


def test_step_frequencies_follow_weights(spark):
    edges = _edges(spark)
    walks = random_walks(spark, edges, num_walks=3000, walk_length=2, seed=11)
    firsts = Counter(r["path"][1] for r in walks.where(F.col("start") == "p_hub").collect())
    total = sum(firsts.values())
    for title, weight in [("t1", 1.0), ("t2", 0.5), ("t3", 0.25)]:
        assert firsts[title] / total == pytest.approx(weight / 1.75, abs=0.03)


def test_strong_return_bias_steps_back(spark):
    edges = _edges(spark)
    walks = random_walks(spark, edges, num_walks=200, walk_length=3, p=1e-6, q=1.0, seed=5)
    rows = walks.where(F.size("path") == 3).collect()
    back = sum(1 for r in rows if r["path"][2] == r["path"][0])
    assert back / len(rows) > 0.99


def test_walks_do_not_depend_on_partitioning(spark):
    edges = _edges(spark)
    one = random_walks(spark, edges.coalesce(1), num_walks=4, walk_length=5, seed=9)
    many = random_walks(spark, edges.repartition(7), num_walks=4, walk_length=5, seed=9)

    def key(r):
        return (r["start"], r["walk"], tuple(r["path"]))

    assert sorted(map(key, one.collect())) == sorted(map(key, many.collect()))


@pytest.mark.parametrize(("p", "q"), [(1.0, 1.0), (0.5, 2.0)])
def test_cut_walks_equal_uncut_walks(spark, p, q):
    edges = _edges(spark)
    uncut = random_walks(spark, edges, num_walks=3, walk_length=9, p=p, q=q, seed=4, checkpoint_every=0)
    cut = random_walks(spark, edges, num_walks=3, walk_length=9, p=p, q=q, seed=4, checkpoint_every=2)

    def key(r):
        return (r["start"], r["walk"], tuple(r["path"]))

    rows = sorted(map(key, cut.collect()))
    assert rows == sorted(map(key, uncut.collect()))
    # p_d, p_z and t_zero have only zero-weight edges, so their walks stop at the start.
    assert all(len(path) == (1 if start in ("p_d", "p_z", "t_zero") else 9) for start, _, path in rows)


def test_batches_give_the_same_walks_and_leave_no_steps(spark):
    edges = _edges(spark)
    settings = dict(num_walks=7, walk_length=8, seed=6, checkpoint_every=2)
    whole = random_walks(spark, edges, **settings)
    steps = Path(urlparse(checkpoint_dir(spark)).path, "marquee-tables")
    before = set(steps.glob("*/walkers_*"))
    batches = random_walks(spark, edges, **settings, batch_walks=30)
    assert set(steps.glob("*/walkers_*")) == before
    assert len({Path(urlparse(f).path).parent for f in batches.inputFiles()}) > 1

    def key(r):
        return (r["start"], r["walk"], tuple(r["path"]))

    assert sorted(map(key, batches.collect())) == sorted(map(key, whole.collect()))


def test_many_segments_join_in_step_order(spark):
    edges = _edges(spark)
    uncut = random_walks(spark, edges, num_walks=2, walk_length=13, seed=8, checkpoint_every=0)
    cut = random_walks(spark, edges, num_walks=2, walk_length=13, seed=8, checkpoint_every=1)

    def key(r):
        return (r["start"], r["walk"], tuple(r["path"]))

    assert sorted(map(key, cut.collect())) == sorted(map(key, uncut.collect()))


def test_a_step_shuffles_only_the_walkers(spark):
    from marquee.operators.graph import _arc_table_for_steps, _step, arc_buckets

    intervals = arc_intervals(_edges(spark))
    buckets = arc_buckets(intervals).select(
        F.col("src").alias("cur"),
        "bucket",
        F.col("dst").alias("nxt"),
        "lo",
        "hi",
        F.col("dst_total").alias("nxt_total"),
        F.col("dst_width").alias("nxt_width"),
        "rev_lo",
        "rev_hi",
    )
    walkers = spark.createDataFrame(
        [("p_hub", 0, "p_hub", 1_750_000, 583_334, ["p_hub"])],
        "start string, walk int, cur string, total bigint, width bigint, trail array<string>",
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        arcs, table = _arc_table_for_steps(spark, buckets)
        stepped = _step(walkers, arcs, 1, 0, 1.0, 1.0, False)
        plan = stepped._jdf.queryExecution().executedPlan().toString()
        assert stepped.count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        if table:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    assert table is not None
    assert plan.count("Exchange hashpartitioning") == 1
