"""Mix sources to target weights by balanced sampling with the cube method.

Sources share a budget of words by weight. A source may be repeated up to a limit; what it
cannot take is shared again among the others by weight. A source that should appear ``r`` times
has every document ``floor(r)`` times, and once more with probability ``r - floor(r)``. The cube
method makes that last choice: inclusion probabilities move along directions that keep the
source's word total and document total unchanged, until all but two of a block are 0 or 1. The
undecided documents of all blocks meet in the next, smaller level. At the end at most two per
source are rounded, to the nearest word total.

Blocks hold a bounded number of documents, so a source with a third of all rows is spread over
many tasks. The order in a block depends on the documents alone, so reruns agree.

Defined results: a null or empty text has size 0; a null source is a source of its own, ranked
last; repeated rows are documents of their own; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.texts import WORD
from marquee.session import materialize

BLOCK = 20_000
_UNITS = "source string, source_size long, target double, doc_id long, size long, extra double, times long"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source its documents, ``source_size`` and ``target`` number of words.

    ``weights`` are dealt to the sources in code point order, again and again; ``share`` is the
    total target as a multiple of all words and ``most`` the largest repetition of a source.
    The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")
    )
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.withColumn(
        "weight", F.get(dealt, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    )
    # Sources reach their limit in the order of limit per weight. One is held at its limit if an
    # even share of what those before it leave over would exceed it.
    limit = F.col("source_size") * float(most)
    filling = everything.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    left = float(share) * F.sum("source_size").over(everything) - F.coalesce(
        F.sum(limit).over(before), F.lit(0.0)
    )
    ranked = ranked.withColumn("level", left / F.sum("weight").over(onward)).withColumn(
        "full", F.col("level") * F.col("weight") >= limit
    )
    # The level falls from source to source, so the first one below its limit has the largest.
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return ranked.select(
        "source",
        "source_size",
        "n_docs",
        F.when(F.col("full"), limit).otherwise(common * F.col("weight")).alias("target"),
    )


def _fly(size: list[float], chance: list[float], draw: np.ndarray) -> list[float]:
    """Move ``chance`` until at most two values lie strictly between 0 and 1.

    Three undecided documents at a time have one direction that changes neither the sum of
    chances nor the sum of chance times size. Following it, up or down, decides at least one.
    """
    held: list[int] = []
    for i in range(len(size)):
        if not 1e-9 < chance[i] < 1 - 1e-9:
            chance[i] = float(round(chance[i]))
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        way = [size[b] - size[c], size[c] - size[a], size[a] - size[b]]
        if not any(way):
            way = [1.0, -1.0, 0.0]
        up = min((1 - chance[k]) / w if w > 0 else -chance[k] / w for k, w in zip(held, way) if w)
        down = min(chance[k] / w if w > 0 else (chance[k] - 1) / w for k, w in zip(held, way) if w)
        step = up if draw[i] * (up + down) < down else -down
        for k, w in zip(held, way):
            chance[k] += step * w
            if not 1e-9 < chance[k] < 1 - 1e-9:
                chance[k] = float(round(chance[k]))
        held = [k for k in held if 0 < chance[k] < 1]
    return chance


def _land(size: list[float], chance: list[float]) -> list[float]:
    """Round the last undecided chances, at most two, to the nearest total size."""
    open_ = [i for i, p in enumerate(chance) if 0 < p < 1]
    aim = sum(size[i] * chance[i] for i in open_)
    best = min(product((0.0, 1.0), repeat=len(open_)), key=lambda v: abs(sum(size[i] * x for i, x in zip(open_, v)) - aim))
    for i, x in zip(open_, best):
        chance[i] = x
    return chance


def _decide(last: bool):
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(_key=pd.util.hash_array(rows["doc_id"].fillna(-1).to_numpy("int64")))
        rows = rows.sort_values(["_key", "doc_id", "size"], kind="stable")
        draw = pd.util.hash_array(rows["_key"].to_numpy("uint64") ^ np.uint64(0x9E3779B97F4A7C15)) / 2.0**64
        size = rows["size"].astype(float).tolist()
        chance = _fly(size, rows["extra"].tolist(), draw)
        return rows.assign(extra=_land(size, chance) if last else chance)[
            ["source", "source_size", "target", "doc_id", "size", "extra", "times"]
        ]

    return block


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block: int = BLOCK,
) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and ``times``, how often it is taken."""
    sizes = materialize(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    targets = materialize(source_targets(sizes, weights, share, most), "targets")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_ = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("times", F.floor(wanted).cast("long"))
        .withColumn("extra", wanted - F.floor(wanted))
        .withColumn("_block", F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("n_docs") / block)))
    )
    done = None
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    while True:
        last = largest <= block
        dealt = materialize(open_.groupBy("source", "_block").applyInPandas(_decide(last), _UNITS), "dealt")
        decided = dealt.where(F.col("extra").isin(0.0, 1.0))
        done = decided if done is None else done.unionByName(decided)
        if last:
            break
        # Each block leaves two documents at most.
        largest = 2 * (largest // block + 1)
        parts = largest // block + 1
        open_ = dealt.where(~F.col("extra").isin(0.0, 1.0)).withColumn(
            "_block", F.pmod(F.xxhash64("size", "doc_id"), F.lit(parts))
        )
    return done.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("times") + F.col("extra").cast("long")).alias("times")
    )
