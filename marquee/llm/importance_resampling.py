"""Draw the documents that look most like a target collection, by importance resampling.

Runs of one to three words are hashed into buckets. How much more frequent a bucket is in the
target than in the corpus is its gain, and a document's weight is the sum of gains over all its
features. The gains are an array of fixed size, which every task looks up. Noise that depends only
on the document's id turns the highest scores into a random draw without replacement.

The cutoff is found without sorting the corpus: a quantile sketch brackets it, exact counts of the
rows outside check the bracket or widen it, and only the rows inside are sorted.

Defined results: a null or empty text has no features and weight 0; repeated rows take part once
each; a missing ``doc_id`` counts as empty text in the noise and comes last among equal scores;
an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import map_rows, term_stretches
from marquee.operators.analysis import global_positions
from marquee.session import materialize

BUCKETS = 10_000
PERCENT = 5
LEAST_WORDS = 20
SEED = 42
#: Share of all rows that the first bracket covers on either side of the cutoff.
MARGIN = 0.002


def feature_hashes(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """Stretch by stretch, the number of words and the CRC-32 of every run of one to three words.

    A run's checksum continues that of the run without its last word, so no run is ever built.
    """
    carried: list[bytes] = []
    for words in term_stretches(text):
        k, n = len(carried), len(words)
        words = carried + words
        spaced = [b" " + w for w in words[1:]]
        ones = list(map(crc32, words))
        twos = list(map(crc32, spaced, ones))
        threes = list(map(crc32, spaced[1:], twos))
        # The carried words, and the pair of them, were counted with the stretch before.
        yield n, np.array(ones[k:] + twos[max(k - 1, 0) :] + threes, "int64")
        carried = words[-2:]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``, the features of all ``texts`` in it; buckets without any are missing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, "int64")
        for batch in batches:
            for text in batch.column(0):
                for _, hashes in feature_hashes(text.as_py()):
                    counts += np.bincount(hashes % buckets, minlength=buckets)
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found), pa.array(counts[found])], names=["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def gains(target: DataFrame, corpus: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Per bucket, 1000 times the logarithm of its smoothed share in ``target`` over that in ``corpus``.

    Both are tables of :func:`bucket_counts`, of at most ``buckets`` rows each.
    """
    t, s = [0.0] * buckets, [0.0] * buckets
    for held, counts in ((t, target), (s, corpus)):
        for row in counts.collect():
            held[row["bucket"]] = float(row["n"])
    all_t, all_s = sum(t) + buckets, sum(s) + buckets
    return [math.floor(1000 * math.log((a + 1) * all_s / ((b + 1) * all_t))) for a, b in zip(t, s)]


def weigh(docs: DataFrame, by_bucket: Sequence[int]) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""
    table = np.array(by_bucket, "int64")

    def each(doc_id: int | None, text: bytes | None) -> Iterator[tuple]:
        n_words = n_features = weight = 0
        for n, hashes in feature_hashes(text):
            n_words += n
            n_features += len(hashes)
            weight += int(table[hashes % len(table)].sum())
        yield doc_id, n_words, n_features, weight

    held = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_rows(held, ["doc_id", "text"], each, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int = SEED) -> Column:
    """A Gumbel variable times 1000, rounded down, from a hash of ``doc_id``."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def draw(scored: DataFrame, eligible: Column, percent: int = PERCENT, margin: float = MARGIN) -> DataFrame:
    """``scored`` with ``rank``: 1 for the highest ``score``, null beyond ``percent`` % of the eligible rows.

    ``scored`` is read several times, so it should be a written table. Equal scores go by ``doc_id``.
    """
    scored = scored.withColumn("_row", F.monotonically_increasing_id()).withColumn("_able", F.coalesce(eligible, F.lit(False)))
    scored = materialize(scored, "scored")
    able = scored.where("_able")
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("_row")]
    n = able.count()
    k = percent * n // 100
    unranked = lambda rows: rows.withColumn("rank", F.lit(None).cast("long"))
    if not k:
        return unranked(scored).drop("_row", "_able")
    while True:
        low, high = 1 - k / n - margin, 1 - k / n + margin
        sketch = F.percentile_approx("score", [max(low, 0.0), min(high, 1.0)], math.ceil(4 / margin))
        ends = able.agg(sketch).first()[0]
        below = F.col("score") < ends[0] if low > 0 else F.lit(False)
        above = F.col("score") > ends[1] if high < 1 else F.lit(False)
        n_above, n_below = able.agg(F.count_if(above), F.count_if(below)).first()
        if n_above < k <= n - n_below:
            break
        margin *= 4
    inside = global_positions(able.where(~above & ~below), order)
    chosen = able.where(above).unionByName(inside.where(F.col("position") < k - n_above).drop("position"))
    ranked = global_positions(chosen, order).withColumn("rank", F.col("position") + 1).drop("position")
    left = scored.where(~F.col("_able") | below).unionByName(inside.where(F.col("position") >= k - n_above).drop("position"))
    return ranked.unionByName(unranked(left)).drop("_row", "_able")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document's ``n_words, n_features, weight, score`` and its ``rank`` among those drawn.

    ``percent`` % of the documents with at least ``least_words`` words are drawn; the others have
    no rank.
    """
    by_bucket = gains(bucket_counts(target), bucket_counts(docs))
    return draw(weigh(docs, by_bucket).withColumn("score", F.col("weight") + noise(seed)), F.col("n_words") >= least_words, percent)
