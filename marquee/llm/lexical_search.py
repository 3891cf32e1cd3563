"""Ranked full-text search: the best-matching documents for each of a set of query texts.

The index is cut into shards of bounded size, each made by one task from the rows it reads. For
every term a shard lists the documents that hold it, in blocks of ``BLOCK`` documents, and keeps
the largest score part of each block and of the whole list. The search then follows Block-Max
MaxScore: with the tenth-best score so far as the bar, the lists whose bounds together stay below
it cannot bring in a document alone. Only the other, essential lists are read for candidates. A
candidate goes as soon as the block maxima of the lists not yet read cannot lift it over the bar,
and a block without a candidate left is never decoded. Each shard hands on its best few per query.

A document's score sums, over the query's terms that it holds, the term's weight times a part that
rises with the term's share of the document. All of it is in whole numbers, so reruns agree.

Defined results: null and empty texts hold no term; rows that share an ``item_id``, null included,
are one query with the terms of all of them; repeated documents are ranked once each; a missing
``doc_id`` comes first among equal scores; without documents or items the result is empty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.texts import map_rows, term_stretches
from marquee.session import materialize

TOP = 10
#: Documents that a block covers, and the most documents and terms of a shard.
BLOCK = 512
SHARD_DOCS = 1 << 14
SHARD_TERMS = 2_000_000
#: Terms of the queries that are searched for at once.
QUERY_TERMS = 200_000
#: Stands for a missing document id, which sorts first.
NO_ID = -(2**63)

_LISTS = "shard long, term binary, n_docs long, top long, blocks binary, places binary, counts binary"
_BLOCK = np.dtype([("number", "<u2"), ("size", "<u2"), ("top", "<i8")])


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """The number of documents with a term, and of all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = terms = 0
        for batch in batches:
            for text in batch.column(0):
                n = sum(map(len, term_stretches(text.as_py())))
                docs, terms = docs + (n > 0), terms + n
        yield pa.record_batch([pa.array([docs]), pa.array([terms])], names=["docs", "terms"])

    sizes = docs.select(F.col("text").cast("binary")).mapInArrow(run, "docs long, terms long")
    return tuple(sizes.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first())


def score_part(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``times`` occurrences of a term add in a document of relative ``length``."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class _Shard:
    """The documents that a task has read since its last shard, and their term lists."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.terms: list[np.ndarray] = []
        self.sizes: list[int] = []
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.held = 0

    def add(self, doc_id: int | None, text: bytes | None, n_docs: int, n_terms: int) -> None:
        found = [np.fromiter(map(self.numbers.__getitem__, words), "int64", len(words)) for words in term_stretches(text)]
        size = sum(map(len, found))
        if size:
            self.terms += found
            self.sizes.append(size)
            self.ids.append(NO_ID if doc_id is None else doc_id)
            self.lengths.append(10 + 90 * size * n_docs // n_terms)
            self.held += size

    def lists(self, shard: int) -> pa.RecordBatch:
        """One row per term, and one with an empty term that holds the documents themselves."""
        at = np.repeat(np.arange(len(self.sizes)), self.sizes)
        keys, times = np.unique(np.concatenate(self.terms) * SHARD_DOCS + at, return_counts=True)
        places, lengths = keys % SHARD_DOCS, np.array(self.lengths, "int64")
        parts = score_part(times, lengths[places])
        first = np.flatnonzero(np.diff(keys // SHARD_DOCS, prepend=-1))
        block = np.flatnonzero(np.diff(keys // BLOCK, prepend=-1))
        blocks = np.empty(len(block), _BLOCK)
        blocks["number"] = places[block] // BLOCK
        blocks["size"] = np.diff(block, append=len(keys))
        blocks["top"] = np.maximum.reduceat(parts, block)

        def cut(values: np.ndarray, starts: np.ndarray, one: np.ndarray) -> pa.Array:
            ends = np.append(starts, len(values)) * values.itemsize
            data = values.tobytes() + one.tobytes()
            offsets = np.append(ends, len(data)).astype("<i4")
            return pa.Array.from_buffers(pa.binary(), len(starts) + 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])

        return pa.record_batch(
            [
                pa.array(np.full(len(first) + 1, shard)),
                pa.array([*self.numbers, b""], pa.binary()),
                pa.array(np.append(np.diff(first, append=len(keys)), len(self.ids))),
                pa.array(np.append(np.maximum.reduceat(parts, first), 0)),
                cut(blocks, np.searchsorted(block, first), blocks[:0]),
                cut(places.astype("<u2"), first, np.array(self.ids, "<i8")),
                cut(times.astype("<u4"), first, lengths.astype("<i8")),
            ],
            names=["shard", "term", "n_docs", "top", "blocks", "places", "counts"],
        )


def build_index(docs: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """The term lists of all ``docs``, whose :func:`corpus_size` is given. Nothing is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, _Shard()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                shard.add(doc_id.as_py(), text.as_py(), n_docs, n_terms)
                if len(shard.ids) == SHARD_DOCS or shard.held >= SHARD_TERMS:
                    yield shard.lists(number)
                    number, shard = number + 1, _Shard()
        if shard.ids:
            yield shard.lists(number)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, _LISTS)


class _List:
    """A term's documents in a shard, with what a query needs to know of them."""

    def __init__(self, row: tuple, lengths: np.ndarray) -> None:
        self.top, self.lengths = row.top, lengths
        self.blocks = np.frombuffer(row.blocks, _BLOCK)
        self.ends = np.cumsum(self.blocks["size"], dtype="int64")
        self.places, self.counts = np.frombuffer(row.places, "<u2"), np.frombuffer(row.counts, "<u4")

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the block and score parts of its documents."""
        part = slice(self.ends[k] - self.blocks["size"][k], self.ends[k])
        places = self.places[part].astype("int64")
        return places % BLOCK, score_part(self.counts[part].astype("int64"), self.lengths[places])


def best_documents(lists: list[tuple[int, _List]], ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``top`` best documents of a shard; ``lists`` pairs weights with term lists."""
    lists = sorted(lists, key=lambda x: x[0] * x[1].top)
    bounds = np.cumsum([w * x.top for w, x in lists])
    n_blocks = len(ids) // BLOCK + 1
    tops, which = np.zeros((len(lists), n_blocks), "int64"), np.full((len(lists), n_blocks), -1)
    for i, (w, x) in enumerate(lists):
        tops[i, x.blocks["number"]] = w * x.blocks["top"]
        which[i, x.blocks["number"]] = np.arange(len(x.blocks))
    # upto[i]: what the lists up to i can add at most, block by block.
    upto = np.cumsum(tops, axis=0)
    bar, found, scores = 1, np.zeros(0, "int64"), np.zeros(0, "int64")
    for b in np.argsort(-upto[-1], kind="stable"):
        if upto[-1, b] < bar:
            break
        held = np.zeros(BLOCK, "int64")
        essential = int(np.searchsorted(bounds, bar))
        for i in range(essential, len(lists)):
            if which[i, b] >= 0:
                places, parts = lists[i][1].block(which[i, b])
                held[places] += lists[i][0] * parts
        left = np.flatnonzero(held)
        for i in range(essential - 1, -1, -1):
            left = left[held[left] + upto[i, b] >= bar]
            if not len(left):
                break
            if which[i, b] >= 0:
                places, parts = lists[i][1].block(which[i, b])
                held[places] += lists[i][0] * parts
        left = left[held[left] >= bar]
        if len(left):
            found, scores = np.append(found, ids[b * BLOCK + left]), np.append(scores, held[left])
            best = np.lexsort((found, -scores))[:top]
            found, scores = found[best], scores[best]
            bar = max(1, int(scores[-1])) if len(scores) == top else 1
    return found, scores


def _search(queries: dict[int | None, list[tuple[bytes, int]]], top: int):
    """A function that finds the best documents of one shard for every query."""

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        own = next(r for r in rows.itertuples() if not r.term)
        ids, lengths = np.frombuffer(own.places, "<i8"), np.frombuffer(own.counts, "<i8")
        lists = {bytes(r.term): _List(r, lengths) for r in rows.itertuples() if r.term}
        out = []
        for item, terms in queries.items():
            present = [(w, lists[t]) for t, w in terms if w and t in lists]
            if present:
                found, scores = best_documents(present, ids, top)
                out.append(pd.DataFrame({"item_id": pd.array([item] * len(found), "Int64"), "doc_id": found, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"item_id": [], "doc_id": [], "score": []}, dtype="int64")

    return shard


def query_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of every query, as ``item_id, term``."""

    def each(item_id: int | None, text: bytes | None) -> Iterator[tuple]:
        for words in term_stretches(text):
            yield from ((item_id, term) for term in set(words))

    held = items.select("item_id", F.col("text").cast("binary").alias("text"))
    return map_rows(held, ["item_id", "text"], each, "item_id long, term binary").distinct()


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of highest score above 0 for every item: ``item_id, rank, doc_id, score``.

    Queries are taken in groups whose terms fit a task; each group reads only its own terms' lists.
    """
    n_docs, n_terms = corpus_size(docs)
    index = materialize(build_index(docs, n_docs, n_terms), "index")
    wanted = materialize(query_terms(items), "query_terms")
    groups = wanted.count() // QUERY_TERMS + 1
    found = None
    for group in range(groups):
        terms = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group)
        # About QUERY_TERMS rows whatever the corpus holds, so they go to the lists and not the lists to them.
        needed = materialize(terms.select("term").distinct(), "group_terms")
        held = index.select("term", "n_docs").join(F.broadcast(needed), "term", "left_semi").groupBy("term").agg(F.sum("n_docs").alias("df"))
        weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
        queries: dict[int | None, list[tuple[bytes, int]]] = defaultdict(list)
        for row in terms.join(held.select("term", weight.alias("weight")), "term").collect():
            queries[row["item_id"]].append((bytes(row["term"]), row["weight"]))
        lists = index.join(F.broadcast(needed.unionByName(needed.sparkSession.createDataFrame([(b"",)], "term binary"))), "term", "left_semi")
        best = lists.groupBy("shard").applyInPandas(_search(dict(queries), top), "item_id long, doc_id long, score long")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"
    )
