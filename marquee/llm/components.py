"""Connected components of a graph given as a table of links.

Each round every node moves to the neighbour (or itself) of lowest priority, and links follow
their ends. Priorities are hashes that change with the round, so the number of nodes left falls by
a constant share on average whatever the graph looks like. Links and labels stay in tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (a long, b long)."""
    links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels, turn = None, 0
    while True:
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        by_priority = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("p"), c.alias("to"))
        moves = materialize(
            ends.groupBy(F.col("e.a").alias("node"))
            .agg(F.min(by_priority(F.col("e.b"))).alias("near"))
            .select("node", F.least("near", by_priority(F.col("node")))["to"].alias("to")),
            "moves",
        )
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            labels = labels.join(moves.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        labels = materialize(labels, "labels")
        first = moves.select(F.col("node").alias("a"), F.col("to").alias("a_to"))
        second = moves.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        links = materialize(
            links.join(first, "a")
            .join(second, "b")
            .where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct(),
            "links",
        )
        turn += 1
        if links.isEmpty():
            return labels
