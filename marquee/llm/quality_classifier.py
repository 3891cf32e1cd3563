"""Learn document quality from labelled examples and score every document.

Words get vectors by random indexing: each has a fixed sparse random vector, and its word vector
is the sum of those of its neighbours in the sample. A document is the mean of its words'
vectors. A network with one hidden layer, written in numpy, turns that into a logit, and a
temperature fitted on examples that the network has not seen makes the logit a probability.

The fit reads at most ``max_fit`` labelled documents, chosen by a hash of their id; the word
table has a fixed number of hashed rows. Scoring covers every document and its whole text.

Defined results: null and empty texts get the score of a document without words; a label that is
null is ignored; several labels of one document count as the lowest. Without labels of both kinds
nothing can be learnt, and a ``ValueError`` says so.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import map_rows
from marquee.session import materialize

ROWS, WIDTH, REACH = 1 << 15, 64, 2
MAX_FIT = 10_000
_SLICES = 8
_TOKEN = re.compile(r"\w+|[^\w\s]+")


class _Rows(dict):
    """Token to row of the word table; bounded, since it only saves hashing."""

    def __missing__(self, token: str) -> int:
        if len(self) > 200_000:
            self.clear()
        row = self[token] = zlib.crc32(token.encode("utf-8", "replace")) % ROWS
        return row


_rows = _Rows()


def token_rows(text: str | None) -> np.ndarray:
    """The word-table row of every word and mark of a text; row 0 stands for "the same again"."""
    rows = np.array([_rows[t] for t in _TOKEN.findall(text or "")], dtype=np.int64)
    rows[1:][rows[1:] == rows[:-1]] = 0
    return rows


def index_vectors(seed: int = 7) -> np.ndarray:
    """The sparse random vector of each row: eight entries of plus or minus one."""
    draw = np.random.default_rng(seed)
    out = np.zeros((ROWS, WIDTH), np.float32)
    at = draw.integers(0, WIDTH, (ROWS, 8))
    np.put_along_axis(out, at, draw.choice(np.array([-1, 1], np.float32), (ROWS, 8)), axis=1)
    return out


def word_vectors(sample: DataFrame) -> np.ndarray:
    """Sum of the neighbours' random vectors per row over ``sample``, scaled to length 1."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, table = index_vectors(), np.zeros((ROWS, WIDTH), np.float32)
        for batch in batches:
            for text in batch["text"]:
                rows = token_rows(text)
                if not len(rows):
                    continue
                near = np.zeros((len(rows) + 2 * REACH, WIDTH), np.float32)
                own = index[rows]
                for step in range(2 * REACH + 1):
                    if step != REACH:
                        near[step : step + len(rows)] += own
                order = np.argsort(rows, kind="stable")
                first = np.flatnonzero(np.diff(rows[order], prepend=-1))
                table[rows[order][first]] += np.add.reduceat(near[REACH:-REACH][order], first)
        yield pd.DataFrame({"part": range(_SLICES), "data": [x.tobytes() for x in np.split(table, _SLICES)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float32) for x in rows["data"])
        return pd.DataFrame({"part": rows["part"][:1], "data": [total.tobytes()]})

    parts = sample.select("text").repartition(_SLICES).mapInPandas(gather, "part int, data binary")
    summed = parts.groupBy("part").applyInPandas(add, "part int, data binary").orderBy("part").collect()
    table = np.frombuffer(b"".join(bytes(r["data"]) for r in summed), np.float32).reshape(ROWS, WIDTH)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of a text, zero without words."""
    rows = token_rows(text)
    return vectors[rows].mean(axis=0) if len(rows) else np.zeros(WIDTH, np.float32)


@dataclass
class Classifier:
    """Word vectors, scaling, the two layers and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((x - self.mean) / self.spread @ w1 + b1) @ w2 + b2)[:, 0]

    def score(self, text: str | None) -> float:
        logit = float(self.logits(pooled(text, self.vectors)[None])[0]) / self.temperature
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def _train(model: Classifier, x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 3e-3) -> None:
    """Adam on the mean log loss with a little weight decay."""
    draw = np.random.default_rng(1)
    x = (x - model.mean) / model.spread
    first, second, t = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        order = draw.permutation(len(x))
        for at in range(0, len(x), 128):
            xs, ys = x[order[at : at + 128]], y[order[at : at + 128], None]
            w1, b1, w2, b2 = model.layers
            hidden = np.tanh(xs @ w1 + b1)
            off = (1 / (1 + np.exp(-(hidden @ w2 + b2))) - ys) / len(xs)
            back = off @ w2.T * (1 - hidden**2)
            t += 1
            for i, g in enumerate((xs.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ off + 1e-4 * w2, off.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                model.layers[i] = model.layers[i] - rate * (first[i] / (1 - 0.9**t)) / (
                    np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8
                )


def fit(docs: DataFrame, labels: DataFrame, max_fit: int = MAX_FIT) -> Classifier:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label of 0 or 1)."""
    known = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.min("label").alias("label"))
    # The hashed order is a fixed random one; at most max_fit short rows, small enough to broadcast.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit)
    sample = materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"), "sample"
    )
    vectors = word_vectors(sample)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(doc_id: int, text: str | None, label: int) -> Iterator[tuple]:
        yield doc_id, label, pooled(text, shared.value).tolist()

    rows = map_rows(sample, ["doc_id", "text", "label"], pool, "doc_id long, label int, x array<float>").toPandas()
    shared.unpersist()
    if rows["label"].nunique() < 2:
        raise ValueError("the labelled documents must hold both good and bad examples")
    rows = rows.sort_values(["doc_id", "label"]).sample(frac=1, random_state=0)
    x, y = np.stack(rows["x"]).astype(np.float64), rows["label"].to_numpy(float)
    draw = np.random.default_rng(2)
    model = Classifier(
        vectors,
        x.mean(0),
        x.std(0) + 1e-6,
        [draw.normal(0, 0.1, (WIDTH, 32)), np.zeros(32), draw.normal(0, 0.1, (32, 1)), np.zeros(1)],
    )
    held = max(1, len(x) // 5)
    _train(model, x[held:], y[held:])
    logits = model.logits(x[:held])
    loss = lambda t: np.logaddexp(0, np.where(y[:held] == 1, -logits, logits) / t).mean()
    model.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return model


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is good, for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(doc_id: int | None, text: str | None) -> Iterator[tuple]:
        yield doc_id, shared.value.score(text)

    return map_rows(docs, ["doc_id", "text"], each, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Classifier, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t) >= least for t in batch.column(text).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
