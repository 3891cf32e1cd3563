"""Approximate search for the largest inner products with a hierarchical k-means tree.

A tree of centroids is fitted on a bounded sample and every vector is filed under a leaf. A query
visits leaves best bin first: a priority queue holds the branches met so far by their distance,
and the nearest is opened next. How many leaves to visit is calibrated: for a bounded set of
queries the true neighbours are found by a scan of all vectors in blocks, and the visit is
widened until it holds the wanted share of them.

The largest inner product is a nearest neighbour once every vector is given one more component
that brings it to the same length, so vectors of any length can be searched.

Copies of a vector are filed once with their smallest ids, as many as a result can show, so a
vector that a third of all rows share costs no more than another. Leaves are searched in blocks
of bounded size, for bounded groups of queries.

Defined results: vectors that are null, zero, hold null or non-finite components or differ in
length from the most common one take no part; with fewer candidates than asked for, all are
returned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

SAMPLE = 50_000
SAMPLE_VALUES = 8_000_000
LEAVES = 256
BRANCHES = 8
CALIBRATED = 256
RECALL = 0.97
BLOCK = 10_000
QUERIES = 20_000


@dataclass
class Tree:
    """Inner nodes hold centroids and children; a child below 0 is leaf ``-child - 1``."""

    length: float
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    n_leaves: int = 0

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """``x`` with the component that brings each row to the common length."""
        rest = np.maximum(self.length**2 - (x * x).sum(1), 0)
        return np.hstack([x, np.sqrt(rest)[:, None]])

    def grow(self, x: np.ndarray, least: int, draw: np.random.Generator) -> int:
        """Split the lifted rows ``x`` down to leaves of about ``least``; returns the node's place."""
        if len(x) > 2 * least:
            centres, nearest = _k_means(x, BRANCHES, draw)
            used = np.unique(nearest)
            if len(used) > 1:
                node = len(self.centres)
                self.centres.append(centres[used])
                self.children.append([])
                self.children[node] = [self.grow(x[nearest == c], least, draw) for c in used]
                return node
        self.n_leaves += 1
        return -self.n_leaves

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row of ``x``."""
        x, out = self.lifted(x), np.zeros(len(x), np.int64)
        todo = [(0, np.arange(len(x)))] if self.centres else []
        while todo:
            node, rows = todo.pop()
            nearest = _distances(x[rows], self.centres[node]).argmin(1)
            for i, child in enumerate(self.children[node]):
                inside = rows[nearest == i]
                if child < 0:
                    out[inside] = -child - 1
                elif len(inside):
                    todo.append((child, inside))
        return out

    def visit(self, q: np.ndarray) -> Iterator[int]:
        """Leaves from the most to the least promising for the query ``q``."""
        q = np.append(q / np.linalg.norm(q) * self.length, 0.0)
        heap = [(0.0, 0 if self.centres else -1)]
        while heap:
            _, node = heapq.heappop(heap)
            if node < 0:
                yield -node - 1
                continue
            for d, child in zip(_distances(q[None], self.centres[node])[0].tolist(), self.children[node]):
                heapq.heappush(heap, (d, child))


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances less the rows' own squares, which do not change an order."""
    return (centres * centres).sum(1) - 2 * x @ centres.T


def _k_means(x: np.ndarray, k: int, draw: np.random.Generator, turns: int = 8) -> tuple[np.ndarray, np.ndarray]:
    centres = x[draw.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(turns):
        nearest = _distances(x, centres).argmin(1)
        count = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres, _distances(x, centres).argmin(1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    )
    size = F.size("embedding")
    common = sound.groupBy(size.alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(size == (common["n"] if common else 0))


def _top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows per query, cut before the shuffle as well as after."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _nearest_in(q: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per row of ``q`` the places in ``x`` of its ``k`` largest products, and these products.

    Equal products go by the smaller of ``ids``.
    """
    products = q @ x.T
    last = np.partition(products, max(0, len(x) - k), axis=1)[:, max(0, len(x) - k)]
    # The matrix product is rounded, so rows just below the last place are worked out exactly too.
    slack = 1e-9 * (np.abs(last) + np.linalg.norm(q, axis=1) * np.sqrt((x * x).sum(axis=1).max()))
    for row, values, least in zip(q, products, last - slack):
        places = np.flatnonzero(values >= least)
        exact = (x[places] * row).sum(axis=1)
        order = np.lexsort((ids[places], -exact))[:k]
        yield places[order], exact[order]


def _calibrate(filed: DataFrame, asked: DataFrame, tree: Tree, k: int, recall: float, n: int) -> int:
    """The number of leaves to visit for the wanted recall, measured against a full scan."""
    chosen = asked.orderBy(F.xxhash64("query")).limit(n).toPandas()
    q = _matrix(chosen["vector"])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                for i, (places, score) in enumerate(_nearest_in(q, _matrix(rows["vector"]), rows["key"].to_numpy(), k)):
                    yield pd.DataFrame({"query": i, "score": score, "vec_id": rows["key"].to_numpy()[places], "leaf": rows["leaf"].to_numpy()[places]})

    true = filed.select("key", "vector", "leaf").mapInPandas(scan, "query long, score double, vec_id long, leaf int")
    found = _top(true, k).select("query", "leaf").toPandas()
    rank = [{leaf: i for i, leaf in enumerate(tree.visit(row))} for row in q]
    needed = np.sort([rank[i][leaf] for i, leaf in zip(found["query"], found["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1


def search(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """Rows of query_id, rank, vec_id and score: the ``k`` nearest other rows of each query row."""
    usable = _usable(vectors)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = materialize(
        usable.withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= k + 1)
        .groupBy(F.col("embedding").alias("vector"))
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .withColumn("key", F.element_at("ids", 1)),
        "distinct_vectors",
    )
    queries = usable.where(is_query)
    asked = materialize(
        queries.groupBy(F.col("embedding").alias("vector")).agg(F.min("vec_id").alias("query")), "query_vectors"
    )
    n_vectors, longest, width = distinct.agg(
        F.count(F.lit(1)),
        F.max(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v)),
        F.max(F.size("vector")),
    ).first()
    n_queries = asked.count()
    if not n_queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    sample = distinct.orderBy(F.xxhash64("key")).limit(min(SAMPLE, SAMPLE_VALUES // width)).select("vector").toPandas()
    tree = Tree(float(np.sqrt(longest)))
    tree.grow(tree.lifted(_matrix(sample["vector"])), max(16, len(sample) // LEAVES), np.random.default_rng(4))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(leaf=tree.leaf_of(_matrix(rows["vector"])))

    filed = materialize(distinct.mapInPandas(file, "vector array<float>, ids array<long>, key long, leaf int"), "filed")
    width = _calibrate(filed, asked, tree, k, recall, CALIBRATED)

    # Neighbouring leaves share a block; a leaf that is larger than one is dealt over several.
    sizes = {r[0]: (r[1], r[2]) for r in filed.groupBy("leaf").agg(F.count(F.lit(1)), F.sum(F.size("ids"))).collect()}
    blocks: dict[int, tuple[int, int]] = {}
    block = room = 0
    for leaf, (n, _) in sorted(sizes.items()):
        if n > room:
            block, room = block + 1, max(BLOCK, n)
        blocks[leaf] = block, -(-n // BLOCK)
        room -= n
        if blocks[leaf][1] > 1:
            block, room = block + blocks[leaf][1] - 1, 0
    groups = -(-n_queries // QUERIES)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for query, vector in zip(rows["query"], rows["vector"]):
                seen, wanted = 0, {}
                for i, leaf in enumerate(tree.visit(np.asarray(vector, np.float64))):
                    if i >= width and seen > k:
                        break
                    if leaf in blocks:
                        seen += sizes[leaf][1]
                        first, n = blocks[leaf]
                        for b in range(first, first + n):
                            wanted.setdefault(b, []).append(leaf)
                out += [(b, query % groups, query, vector, leaves) for b, leaves in wanted.items()]
            yield pd.DataFrame(out, columns=["block", "part", "query", "vector", "leaves"])

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            first, n = (np.array([blocks[leaf][i] for leaf in rows["leaf"]], np.int64) for i in (0, 1))
            spread = pd.util.hash_array(rows["key"].to_numpy()) % np.maximum(n, 1).astype(np.uint64)
            yield rows.assign(block=first + spread.astype(np.int64))

    def near(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        who, which, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(asked) and len(stored):
            q, x = _matrix(asked["vector"]), _matrix(stored["vector"])
            by_leaf = {leaf: np.asarray(at) for leaf, at in stored.groupby("leaf").indices.items()}
            members = pd.Series(asked["leaves"]).explode()
            for leaf, at in pd.Series(np.repeat(np.arange(len(asked)), asked["leaves"].map(len))).groupby(
                members.to_numpy()
            ):
                inside = by_leaf.get(leaf)
                if inside is not None:
                    for i, (places, score) in zip(at, _nearest_in(q[at], x[inside], stored["key"].to_numpy()[inside], k + 1)):
                        who.append(np.full(len(places), i))
                        which.append(inside[places])
                        scores.append(score)
        query, row, score = map(np.concatenate, (who, which, scores))
        # Of all leaves that a query visits here, only its best rows go on.
        order = np.lexsort((stored["key"].to_numpy()[row], -score, query))
        first = np.searchsorted(query[order], query[order])
        best = order[np.arange(len(order)) - first <= k]
        return pd.DataFrame(
            {"query": asked["query"].to_numpy()[query[best]], "score": score[best], "ids": stored["ids"].to_numpy()[row[best]]}
        )

    wanted = asked.mapInPandas(visits, "block long, part long, query long, vector array<float>, leaves array<int>")
    stored = filed.mapInPandas(placed, "vector array<float>, ids array<long>, key long, leaf int, block long").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>"))
    )
    found = (
        wanted.groupBy("block", "part")
        .cogroup(stored.groupBy("block", "part"))
        .applyInPandas(near, "query long, score double, ids array<long>")
        .select("query", "score", F.explode("ids").alias("vec_id"))
    )
    best = (
        _top(found, k + 1)
        .groupBy("query")
        .agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
        .join(asked, "query")
        .select(F.col("vector").alias("embedding"), "near")
    )
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("vec_id")), 1, k)
    return (
        queries.join(best, "embedding")
        .select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("at", "n"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", "n.score")
    )
