"""The bipartite person-title credit graph: edges, vertices, adjacency and walks.

Random walks (node2vec, Grover and Leskovec, KDD 2016) are built from joins only:

* Each directed arc gets an integer interval ``[lo, hi)`` of its source's total weight, from
  a prefix sum over the source's arcs. The prefix sum is two-level -- within salted chunks,
  then over the chunk totals -- so a hub with a huge degree is never sorted in one task.
* The interval space of every node is cut into buckets about one average arc wide, and each
  arc is listed under the buckets it overlaps. A walker draws a point, computes its bucket
  and finds its next arc with one equi-join on (node, bucket): no range join, and a hub's
  walkers spread over its buckets.
* The (node, bucket) arc table is written once as a table bucketed on that key, so each
  step shuffles only the walkers, never the arc table.
* Walkers carry only the nodes visited since the last lineage cut. Each cut writes that
  stretch out as a segment, and one join on (start, walk) puts the segments together at the end,
  so the state moved at every step does not grow with the walk length.
* A large corpus is walked in batches, a share of each vertex's walks at a time. A finished batch
  is written as whole walks and its steps are deleted, so the disks hold the corpus and the steps
  of one batch, not those of all walks.
* Draws come from a hash of (seed, start, walk, step), not ``rand()``, so recomputing a lost
  partition, or repartitioning, reproduces exactly the same walks.
* The graph is bipartite, so a next node is never adjacent to the previous one; the node2vec
  bias reduces to 1/p for stepping back and 1/q for every other arc. Stepping back needs no
  lookup, and the other arcs are drawn by skipping the back arc's interval.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.config import (
    CAST_ROLES,
    NUM_WALKS,
    WALK_LENGTH,
    WALK_P,
    WALK_Q,
)
from marquee.functions.scalars import leadness
from marquee.operators.credits import min_billing
from marquee.operators.skew import salted_join
from marquee.session import checkpoint_dir, materialize, temporary_tables

# Arc weights are turned into integers at this resolution so that interval sums are exact.
WEIGHT_SCALE = 1_000_000

# A source's arcs are spread over this many chunks for the prefix sum of their weights.
PREFIX_CHUNKS = 4096

# Walk state is written to the shared checkpoint folder after this many steps, to keep the plan short.
CHECKPOINT_EVERY = 5

# Walks that go on together: all of a small graph, and at least a tenth of a large one's.
BATCH_WALKS = 20_000_000
MOST_BATCHES = 10


def credit_edges(principals: DataFrame, roles: Sequence[str] | None = CAST_ROLES) -> DataFrame:
    """One weighted edge per (person, title) with a credit in ``roles``: leadness of the best billing.

    Zero-weight edges (billing missing or 0) are kept.
    """
    credits = principals.where(F.col("nconst").isNotNull() & F.col("tconst").isNotNull())
    return min_billing(credits, roles).select("nconst", "tconst", leadness("min_ordering").alias("leadness"))


def base_edges(base: DataFrame) -> DataFrame:
    """Edges from the distinct (person, title, billing) rows of a labelled credit table; NULL billing gives none."""
    return (
        base.select("nconst", "tconst", "min_ordering")
        .where(F.col("min_ordering").isNotNull())
        .distinct()
        .select("nconst", "tconst", leadness("min_ordering").alias("leadness"))
    )


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every vertex of the bipartite graph, tagged ``person`` or ``title``."""
    people = edges.select(F.col("nconst").alias("id")).distinct().withColumn("kind", F.lit("person"))
    titles = edges.select(F.col("tconst").alias("id")).distinct().withColumn("kind", F.lit("title"))
    return people.unionByName(titles)


def graph_adjacency(edges: DataFrame) -> DataFrame:
    """The undirected weighted adjacency as directed arcs in both directions."""
    forward = edges.select(F.col("nconst").alias("src"), F.col("tconst").alias("dst"), F.col("leadness").alias("weight"))
    backward = edges.select(F.col("tconst").alias("src"), F.col("nconst").alias("dst"), F.col("leadness").alias("weight"))
    return forward.unionByName(backward)


def cast_lists(edges: DataFrame) -> DataFrame:
    """The people on each title, sorted by code point, each once, with their number."""
    return (
        edges.groupBy("tconst")
        .agg(F.array_sort(F.collect_set("nconst")).alias("cast"))
        .select("tconst", "cast", F.size("cast").cast("int").alias("cast_size"))
    )


def _uniform_int(bound: Column, *parts: Column) -> Column:
    """A deterministic draw in [0, bound) from a hash of ``parts``."""
    return F.pmod(F.xxhash64(*parts), bound)


def _uniform_unit(*parts: Column) -> Column:
    """A deterministic draw in [0, 1) from a hash of ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def arc_intervals(
    edges: DataFrame, weight_scale: int = WEIGHT_SCALE, chunks: int = PREFIX_CHUNKS, reverse: bool = True
) -> DataFrame:
    """Walkable arcs with their integer interval [lo, hi) in the source's weight range.

    Also returns, per arc, the source's total weight and the destination's, and the
    interval of the reverse arc in the destination's range, so a walker never needs a
    second lookup. Only biased walks read the reverse intervals; without ``reverse`` they are
    NULL and the arcs are not joined to themselves. Every arc of positive weight can be walked,
    however small the weight; arcs of weight 0 are left out.
    """
    arcs = (
        graph_adjacency(edges)
        .where(F.col("weight") > 0)
        .select("src", "dst", F.greatest(F.lit(1), F.round(F.col("weight") * F.lit(weight_scale))).cast("bigint").alias("w"))
        .withColumn("chunk", F.pmod(F.xxhash64("dst"), F.lit(chunks)))
    )
    within = Window.partitionBy("src", "chunk").orderBy("dst").rowsBetween(Window.unboundedPreceding, 0)
    arcs = arcs.withColumn("run", F.sum("w").over(within))
    chunk_totals = arcs.groupBy("src", "chunk").agg(F.sum("w").alias("chunk_w"), F.count(F.lit(1)).alias("chunk_d"))
    before = Window.partitionBy("src").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_offsets = chunk_totals.select(
        "src",
        "chunk",
        F.coalesce(F.sum("chunk_w").over(before), F.lit(0)).alias("offset"),
    )
    node_totals = chunk_totals.groupBy("src").agg(F.sum("chunk_w").alias("total"), F.sum("chunk_d").alias("degree"))
    # One row per node, read by both salted joins and their hot-key checks: written once so
    # that the prefix-sum windows are not recomputed for each of them.
    node_totals = materialize(
        node_totals.withColumn("width", F.greatest(F.lit(1), F.ceil(F.col("total") / F.col("degree")).cast("bigint"))),
        "node_totals",
    )
    placed = arcs.join(chunk_offsets, ["src", "chunk"]).select(
        "src", "dst", "w", (F.col("offset") + F.col("run") - F.col("w")).alias("lo")
    )
    placed = placed.withColumn("hi", F.col("lo") + F.col("w"))
    placed = salted_join(
        placed, node_totals.select("src", "total", "width"), "src", counts=node_totals, rows="degree", spread=["dst"]
    )
    dst_totals = node_totals.select(
        F.col("src").alias("dst"), F.col("total").alias("dst_total"), F.col("width").alias("dst_width")
    )
    dst_degree = node_totals.select(F.col("src").alias("dst"), "degree")
    back = placed.select(
        F.col("src").alias("dst"), F.col("dst").alias("src"), F.col("lo").alias("rev_lo"), F.col("hi").alias("rev_hi")
    )
    placed = salted_join(placed, dst_totals, "dst", counts=dst_degree, rows="degree", spread=["src"])
    if not reverse:
        return placed.withColumns({c: F.lit(None).cast("bigint") for c in ("rev_lo", "rev_hi")})
    return placed.join(back, ["src", "dst"])


def arc_buckets(intervals: DataFrame) -> DataFrame:
    """Each arc listed under every bucket of its source's range that its interval overlaps."""
    first = F.floor(F.col("lo") / F.col("width")).cast("bigint")
    last = F.floor((F.col("hi") - F.lit(1)) / F.col("width")).cast("bigint")
    return intervals.select("*", F.explode(F.sequence(first, last)).alias("bucket"))


def node_totals_of(intervals: DataFrame) -> DataFrame:
    """Per node with a walkable arc: total weight and bucket width."""
    return intervals.select(F.col("src").alias("node"), "total", "width").distinct()


def random_walks(
    spark: SparkSession,
    edges: DataFrame,
    num_walks: int = NUM_WALKS,
    walk_length: int = WALK_LENGTH,
    p: float = WALK_P,
    q: float = WALK_Q,
    seed: int = 0,
    weight_scale: int = WEIGHT_SCALE,
    checkpoint_every: int = CHECKPOINT_EVERY,
    batch_walks: int = BATCH_WALKS,
) -> DataFrame:
    """``num_walks`` walks of up to ``walk_length`` nodes from every vertex of the edge graph.

    Steps follow arc weights with the node2vec return (``p``) and in-out (``q``) bias. A
    vertex with no walkable arc gets one-node walks. Returns ``start, walk, path`` with the
    node ids in walk order. Every step runs before this returns; the result reads the walks
    written to the shared checkpoint folder, about ``batch_walks`` at a time.
    """
    if walk_length < 1 or num_walks < 1:
        raise ValueError("walk_length and num_walks must be at least 1")
    if p <= 0 or q <= 0:
        raise ValueError("p and q must be positive")
    checkpoint_dir(spark)
    edges = materialize(edges.select("nconst", "tconst", "leadness"), "walk_edges")
    intervals = materialize(arc_intervals(edges, weight_scale, reverse=p != q), "arc_intervals")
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
    totals = node_totals_of(intervals)
    vertices = graph_vertices(edges).select(F.col("id").alias("start")).distinct()
    vertices = materialize(vertices.join(totals, vertices["start"] == totals["node"], "left"), "walk_vertices")
    batches = max(1, min(-(-vertices.count() * num_walks // batch_walks), num_walks, MOST_BATCHES))
    cuts = [k * num_walks // batches for k in range(batches + 1)]
    arcs, arc_table = _arc_table_for_steps(spark, buckets)
    done = []
    # The arc table's catalog entry is dropped before this returns, since every batch is written by then.
    try:
        for first, end in zip(cuts, cuts[1:]):
            with temporary_tables():
                walks = _walk(vertices, arcs, range(first, end), walk_length, p, q, seed, checkpoint_every)
                done.append(materialize(walks, "walks", keep=True))
    finally:
        if arc_table:
            spark.sql(f"DROP TABLE IF EXISTS {arc_table}")
    return reduce(DataFrame.unionByName, done)


def _walk(
    vertices: DataFrame, arcs: DataFrame, numbers: range, walk_length: int, p: float, q: float, seed: int, checkpoint_every: int
) -> DataFrame:
    """The walks with the given ``numbers`` from every vertex, joined from their written segments."""
    starts = vertices.select("*", F.explode(F.sequence(F.lit(numbers[0]), F.lit(numbers[-1]))).alias("walk")).select(
        "start",
        "walk",
        F.col("start").alias("cur"),
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.col("width"), F.lit(1)).cast("bigint").alias("width"),
        F.array(F.col("start")).alias("trail"),
        F.lit(None).cast("string").alias("prev"),
        F.lit(None).cast("bigint").alias("prev_total"),
        F.lit(None).cast("bigint").alias("prev_width"),
        F.lit(None).cast("bigint").alias("back_lo"),
        F.lit(None).cast("bigint").alias("back_hi"),
        F.lit(None).cast("bigint").alias("came_lo"),
        F.lit(None).cast("bigint").alias("came_hi"),
    )
    isolated = starts.where(F.col("total") == 0).select("start", "walk", F.col("trail").alias("path"))
    walkers = starts.where(F.col("total") > 0)
    biased = p != q
    if not biased:
        walkers = walkers.select(*_UNBIASED_STATE)
    # Walkers carry only the nodes visited since the last cut; each cut writes that stretch
    # out as one segment, so the state shuffled at every step stays bounded in width.
    segments: list[DataFrame] = []
    for step in range(1, walk_length):
        walkers = _step(walkers, arcs, step, seed, p, q, biased)
        if step == walk_length - 1:
            walkers = materialize(walkers.select("start", "walk", "trail"), f"walkers_{step}")
        elif checkpoint_every and step % checkpoint_every == 0:
            walkers = materialize(walkers, f"walkers_{step}")
        else:
            continue
        segments.append(walkers)
        walkers = walkers.withColumn("trail", F.array().cast("array<string>"))
    if walk_length == 1:
        segments.append(walkers)
    return _join_segments(segments).unionByName(isolated)


def _arc_table_for_steps(spark: SparkSession, buckets: DataFrame) -> tuple[DataFrame, str | None]:
    """The arc table written once, bucketed on the step join key (node, bucket).

    Every step joins the walkers to this table. Written as a bucketed table with as many
    buckets as a shuffle has partitions, its scan already satisfies the join's distribution,
    so a step shuffles only the walkers instead of the arc table as well (a cached,
    repartitioned table would not: the adaptive planner re-shuffles it). The files lie under
    the shared checkpoint folder; the catalog entry is temporary and is returned so that it
    can be dropped. Where the session's catalog cannot hold a bucketed table, the arc table
    is written plainly and each step shuffles it too.
    """
    conf = spark.conf
    partitions = int(
        conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    key = uuid.uuid4().hex
    name = f"marquee_walk_arcs_{key}"
    path = f"{checkpoint_dir(spark).rstrip('/')}/marquee-tables/{key}/arc_buckets"
    try:
        # Dealt by the bucket key first, so that each bucket is one file.
        buckets.repartition(partitions, "cur", "bucket").write.bucketBy(partitions, "cur", "bucket").option("path", path).saveAsTable(name)
    except AnalysisException:
        return materialize(buckets, "arc_buckets"), None
    return spark.table(name), name


# Columns of a walker's state when p == q: the walk is a plain weighted walk and needs no
# memory of the previous node.
_UNBIASED_STATE = ("start", "walk", "cur", "total", "width", "trail")


def _join_segments(segments: list[DataFrame]) -> DataFrame:
    """Whole walks from their segments in order; each segment is shuffled once, on (start, walk)."""
    parts = [segment.select("start", "walk", F.col("trail").alias(f"trail_{k}")) for k, segment in enumerate(segments)]
    whole = reduce(lambda left, right: left.join(right, ["start", "walk"]), parts)
    return whole.select("start", "walk", F.concat(*[f"trail_{k}" for k in range(len(parts))]).alias("path"))


def _step(walkers: DataFrame, buckets: DataFrame, step: int, seed: int, p: float, q: float, biased: bool) -> DataFrame:
    key = [F.lit(seed), F.col("start"), F.col("walk"), F.lit(step)]
    if not biased:
        draw = _uniform_int(F.col("total"), *key, F.lit(2))
        placed = walkers.select(
            *_UNBIASED_STATE, draw.alias("draw"), F.floor(draw / F.col("width")).cast("bigint").alias("bucket")
        )
        moved = placed.join(buckets, ["cur", "bucket"]).where(
            (F.col("lo") <= F.col("draw")) & (F.col("draw") < F.col("hi"))
        )
        return moved.select(
            "start",
            "walk",
            F.col("nxt").alias("cur"),
            F.col("nxt_total").alias("total"),
            F.col("nxt_width").alias("width"),
            F.concat(F.col("trail"), F.array(F.col("nxt"))).alias("trail"),
        )
    back_w = F.col("back_hi") - F.col("back_lo")
    has_back = F.col("prev").isNotNull()
    back_mass = back_w.cast("double") / F.lit(p)
    forward_mass = (F.col("total") - back_w).cast("double") / F.lit(q)
    go_back = has_back & (_uniform_unit(*key, F.lit(1)) * (back_mass + forward_mass) < back_mass)
    plain = _uniform_int(F.col("total"), *key, F.lit(2))
    skipping = _uniform_int(F.greatest(F.col("total") - back_w, F.lit(1)), *key, F.lit(2))
    skipping = F.when(skipping >= F.col("back_lo"), skipping + back_w).otherwise(skipping)
    draw = F.when(has_back, skipping).otherwise(plain)
    walkers = walkers.select(
        "*",
        F.coalesce(go_back, F.lit(False)).alias("go_back"),
        draw.alias("draw"),
        F.floor(draw / F.col("width")).cast("bigint").alias("bucket"),
    )
    back = walkers.where(F.col("go_back")).select(
        "start",
        "walk",
        F.col("prev").alias("cur"),
        F.col("prev_total").alias("total"),
        F.col("prev_width").alias("width"),
        F.concat(F.col("trail"), F.array(F.col("prev"))).alias("trail"),
        F.col("cur").alias("prev"),
        F.col("total").alias("prev_total"),
        F.col("width").alias("prev_width"),
        F.col("came_lo").alias("back_lo"),
        F.col("came_hi").alias("back_hi"),
        F.col("back_lo").alias("came_lo"),
        F.col("back_hi").alias("came_hi"),
    )
    moving = walkers.where(~F.col("go_back"))
    moved = moving.join(buckets, ["cur", "bucket"]).where((F.col("lo") <= F.col("draw")) & (F.col("draw") < F.col("hi")))
    forward = moved.select(
        "start",
        "walk",
        F.col("nxt").alias("cur"),
        F.col("nxt_total").alias("total"),
        F.col("nxt_width").alias("width"),
        F.concat(F.col("trail"), F.array(F.col("nxt"))).alias("trail"),
        F.col("cur").alias("prev"),
        F.col("total").alias("prev_total"),
        F.col("width").alias("prev_width"),
        F.col("rev_lo").alias("back_lo"),
        F.col("rev_hi").alias("back_hi"),
        F.col("lo").alias("came_lo"),
        F.col("hi").alias("came_hi"),
    )
    return forward.unionByName(back)
