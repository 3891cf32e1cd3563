"""Near-duplicate documents by a chosen-path similarity join on word shingles.

A document is the set of its five-word shingles. Documents with equal sets are one from the
start. A sketch of each set holds its smallest shingle under many hash functions. In a tree of
the join, every node picks one of these functions and sends each document to the child of its
smallest shingle, so similar documents tend to stay together. After a few steps the documents of
each node are compared exhaustively by their sketches. Independent trees are repeated until a pair
at the threshold is missed with a chance of about one in a thousand.

Sketches only gather families, generously. Within a family the full sets decide exactly: a
document joins a component if it reaches the threshold with any member, and members already
placed are not compared again, so the work stays far below all pairs.

A node or family too large for one task is cut into blocks, which a few common members join to one
another. Most copies of one text are in one component after that, and pairs within it need no
comparison. Only members outside the largest component go on to meet all others, two blocks at a
time, so no pair is left out. In a family, those that hold too many shingles of their own to have
any link are put aside before.

Defined results: null texts and texts without words have an empty set and stay alone; texts with
fewer than five words have one shingle, the whole sequence. ``doc_id`` identifies a document;
repeated rows give repeated results. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.texts import map_rows
from marquee.session import materialize

SHINGLE = 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
SKETCH = 128
TREES = 12
#: Steps to the nodes of a tree: a pair at the threshold shares one with a chance of 0.75 ** 3.
DEPTH = 3
#: Estimated similarity from which documents are gathered in a family, well below the threshold.
LOOSE = 0.5
NEIGHBOURS = 8
#: Documents of a node compared by their sketches in one task; a larger node is cut into blocks.
NODE = 4_000
#: Documents and shingles compared exactly in one task; a larger family is cut into blocks.
FAMILY, FAMILY_SHINGLES = 4_000, 4_000_000
#: Members of a large group that meet all its blocks first.
COMMON = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD6E8FEB86659FD93)


class _Words(dict):
    """64-bit hashes of words; bounded, since it only saves hashing."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        h = self[word] = xxhash.xxh64_intdigest(word)
        return h


_words = _Words()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(_words.__getitem__, found), np.uint64, len(found))
    if not len(hashes):
        return hashes
    width = min(SHINGLE, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        out = out * _MIX + hashes[i : len(hashes) - width + 1 + i]
    return np.unique(_mixed(out))


@lru_cache(maxsize=1)
def _functions() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The smallest shingle under each hash function, as 32 bits."""
    low = np.full(SKETCH, 2**32 - 1, np.uint32)
    for at in range(0, len(hashes), 4096):
        values = (hashes[at : at + 4096, None] * _functions()) >> np.uint64(32)
        low = np.minimum(low, values.min(axis=0).astype(np.uint32))
    return low


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def document_sets(docs: DataFrame) -> DataFrame:
    """Per document the size of its set, two order-free hashes of it, and its sketch."""

    def each(doc_id: int, text: str | None) -> Iterator[tuple]:
        s = shingles(text)
        sums = [_signed(int(x.sum(dtype=np.uint64))) for x in (_mixed(s + _MIX), _mixed(s ^ _MIX))]
        yield doc_id, len(s), *sums, sketch(s).tobytes() if len(s) else None

    return map_rows(docs, ["doc_id", "text"], each, "doc_id long, n_shingles long, s1 long, s2 long, sketch binary")


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every tree the document's node, with two bits of each sketch value to compare by."""
    for rows in batches:
        if not len(rows):
            continue
        values = np.frombuffer(b"".join(rows["sketch"]), np.uint32).reshape(-1, SKETCH)
        two = (values & 3).astype(np.uint8).reshape(len(rows), -1, 4)
        codes = (two << np.array([0, 2, 4, 6], np.uint8)).sum(axis=2, dtype=np.uint8)
        codes = [c.tobytes() for c in codes]
        every = np.arange(len(rows))
        for tree in range(TREES):
            path = np.full(len(rows), tree + 1, np.uint64)
            for depth in range(1, DEPTH + 1):
                path = _mixed(path * _MIX + depth)
                chosen = (path % np.uint64(SKETCH)).astype(np.int64)
                path = path ^ _mixed(values[every, chosen].astype(np.uint64) + _MIX)
            yield pd.DataFrame({"group": path.view(np.int64), "doc": rows["rep"], "load": 1 / NODE, "data": codes})


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of codes: a quarter of unequal shingles agree in two bits by chance."""
    x = a ^ b
    off = np.bitwise_count((x | (x >> 1)) & np.uint8(0x55)).sum(axis=-1, dtype=np.int64)
    return 1 - off / SKETCH / 0.75


def node_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between documents with alike sketches that meet in a task, for rows sorted by task."""
    held = None
    for rows in _with_end(batches):
        if rows is not None:
            held = rows if held is None else pd.concat([held, rows], ignore_index=True)
            if not len(held):
                continue
            last = held["task"].to_numpy() == held["task"].iloc[-1]
            ready, held = held[~last], held[last]
        else:
            ready = held
        if ready is None or not len(ready):
            continue
        node, doc = ready["task"].to_numpy(), ready["doc"].to_numpy()
        code = np.frombuffer(b"".join(ready["data"]), np.uint8).reshape(len(ready), -1)
        links = []
        starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        ends = np.r_[starts[1:], len(node)]
        small = np.repeat(ends - starts <= NEIGHBOURS, ends - starts)
        # All pairs of a small node, by their distance in the rows.
        for step in range(1, NEIGHBOURS):
            same = np.flatnonzero((node[step:] == node[:-step]) & small[step:])
            same = same[_alike(code[same], code[same + step]) >= LOOSE]
            links.append((doc[same], doc[same + step]))
        for a, b in zip(starts[ends - starts > NEIGHBOURS], ends[ends - starts > NEIGHBOURS]):
            links.append(_stars(doc[a:b], code[a:b]))
        yield pd.DataFrame({"a": np.concatenate([x for x, _ in links]), "b": np.concatenate([x for _, x in links])})


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _stars(doc: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Alike documents of a large node, each linked to the one it was reached from."""
    left, a, b = np.arange(len(doc)), [], []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = _alike(code[left], code[at]) >= LOOSE
            a.append(np.full(near.sum(), doc[at]))
            b.append(doc[left[near]])
            todo += left[near].tolist()
            left = left[~near]
    return np.concatenate(a or [doc[:0]]), np.concatenate(b or [doc[:0]])


def exact_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that span the components of ``sets`` at the threshold, by full intersections."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] * (100 * both >= PERCENT * (len(sets[0]) + len(sets[1]) - both))
    size = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(flat, np.cumsum(size)[:-1])
    marked = np.zeros(len(values), bool)
    left, links = np.arange(len(sets)), []
    while len(left) > 1:
        todo, left = [int(left[0])], left[1:]
        flat = np.concatenate([own[i] for i in left])
        while todo and len(left):
            at = todo.pop()
            marked[own[at]] = True
            both = np.add.reduceat(marked[flat], np.r_[0, np.cumsum(size[left])[:-1]], dtype=np.int64)
            marked[own[at]] = False
            near = 100 * both >= PERCENT * (size[at] + size[left] - both)
            if near.any():
                links += [(at, int(i)) for i in left[near]]
                todo += left[near].tolist()
                flat = flat[np.repeat(~near, size[left])]
                left = left[~near]
    return links


def family_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact links between documents that meet in a task, for rows sorted by task."""
    current, docs, sets = None, [], []

    def compared() -> pd.DataFrame:
        found = exact_links(sets) if len(sets) > 1 else []
        return pd.DataFrame([(docs[i], docs[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    for rows in batches:
        out = []
        for key, doc, data in zip(rows["task"], rows["doc"], rows["data"]):
            if key != current:
                out.append(compared())
                current, docs, sets = key, [], []
            docs.append(doc)
            sets.append(np.frombuffer(data, np.uint64))
        if out:
            yield pd.concat(out)
    yield compared()


def linkable(sets: DataFrame) -> DataFrame:
    """The rows of ``sets`` that share enough shingles with others of their group to have a link at all."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for group, doc, data in zip(rows["group"], rows["doc"], rows["data"]):
                yield pd.DataFrame({"group": group, "doc": doc, "shingle": np.frombuffer(data, np.int64)})

    spread = sets.select("group", "doc", "data").mapInPandas(each, "group long, doc long, shingle long")
    own = spread.groupBy("group", "shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc")).where("n = 1")
    own = own.groupBy("group", "doc").agg(F.count(F.lit(1)).alias("own"))
    enough = 100 * F.coalesce("own", F.lit(0)) <= (100 - PERCENT) * F.octet_length("data") / 8
    return sets.join(own, ["group", "doc"], "left").where(enough).select(sets.columns)


def joined_in_groups(
    rows: DataFrame,
    compare: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """``node`` and ``component`` of all members with links that ``compare`` finds within the groups.

    ``rows`` hold ``group``, ``doc``, ``data`` to compare by, and ``load``, the share of a task that
    the member takes. ``keep`` may drop members of large groups that cannot have a link.
    """

    def links(met: DataFrame) -> DataFrame:
        task = F.when(F.col("meeting") < 0, F.col("group")).otherwise(F.xxhash64("group", "meeting"))
        met = met.select(task.alias("task"), "doc", "data")
        return met.repartition("task").sortWithinPartitions("task", "doc").mapInPandas(compare, "a long, b long")

    def numbers(end: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), end - 1)

    # Two blocks share a task, so each takes half of what fits one.
    blocks = lambda load: F.greatest(F.lit(1), F.ceil(2 * F.col(load)))
    place = lambda of: F.pmod(F.xxhash64("doc"), of)
    large = materialize(
        rows.groupBy("group").agg(F.sum("load").alias("total"), F.count(F.lit(1)).alias("n")).where("total > 1"), "large_groups"
    )
    common = F.pmod(F.xxhash64("doc", F.lit(1)), F.col("n")) < F.least(F.lit(COMMON), F.col("n") / blocks("total"))
    first = (
        F.when(F.col("n").isNull(), F.array(F.lit(-1).cast("long")))
        .when(common, numbers(blocks("total")))
        .otherwise(F.array(place(blocks("total"))))
    )
    joined = components(links(rows.join(large, "group", "left").withColumn("meeting", F.explode(first))))
    if large.isEmpty():
        return joined

    part = F.coalesce("component", "doc").alias("part")
    inside = rows.join(large.select("group"), "group").join(joined.withColumnRenamed("node", "doc"), "doc", "left")
    inside = inside.select("group", "doc", "load", "data", part)
    several = inside.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    inside = materialize(keep(materialize(inside.join(several.select("group"), "group"), "large_members")), "open_members")
    parts = inside.groupBy("group", "part").agg(F.sum("load").alias("load"))
    largest = parts.groupBy("group").agg(
        F.max_by("part", "load").alias("main"), F.max("load").alias("most"), (F.sum("load") - F.max("load")).alias("rest"), F.count("part").alias("parts")
    )
    largest = materialize(largest.where("parts > 1"), "largest_parts")
    if largest.isEmpty():
        return joined
    # Blocks of the members outside the largest component come first in number.
    is_main, outer = F.col("part") == F.col("main"), blocks("rest")
    own = F.when(is_main, outer + place(blocks("most"))).otherwise(place(outer))
    others = F.filter(numbers(F.when(is_main, outer).otherwise(outer + blocks("most"))), lambda b: b != F.col("own"))
    meeting = F.transform(others, lambda b: F.least("own", b) * (outer + blocks("most")) + F.greatest("own", b))
    met = inside.join(largest, "group").withColumn("own", own).withColumn("meeting", F.explode(meeting))
    return components(links(met).union(joined.select("node", "component")))


def group_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (its smallest document) and ``kept``."""
    known = materialize(document_sets(docs), "document_sets")
    distinct = materialize(
        known.where("n_shingles > 0")
        .groupBy("s1", "s2", "n_shingles")
        .agg(F.min("doc_id").alias("rep"), F.any_value("sketch").alias("sketch")),
        "distinct_sets",
    )
    placed = distinct.select("rep", "sketch").mapInPandas(_paths, "group long, doc long, load double, data binary")
    families = joined_in_groups(placed, node_links).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    def each(doc: int, family: int, text: str | None) -> Iterator[tuple]:
        s = shingles(text)
        yield family, doc, max(1 / FAMILY, len(s) / FAMILY_SHINGLES), s.tobytes()

    # The members grow with the documents, so they are never broadcast.
    texts = docs.select("doc_id", "text").join(families.hint("merge"), "doc_id")
    sets = map_rows(texts, ["doc_id", "family", "text"], each, "group long, doc long, load double, data binary")
    joined = joined_in_groups(materialize(sets, "family_sets"), family_links, linkable)
    smallest = joined.groupBy("component").agg(F.min("node").alias("component_id"))
    of_set = distinct.drop("sketch").join(
        joined.join(smallest, "component").select(F.col("node").alias("rep"), "component_id"), "rep", "left"
    )
    result = known.drop("sketch").join(
        of_set.select("s1", "s2", "n_shingles", F.coalesce("component_id", "rep").alias("component_id")),
        ["s1", "s2", "n_shingles"],
        "left",
    )
    component = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
