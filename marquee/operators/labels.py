"""Labels from the published "known for" lists.

Each list is one text field of one person row, so splitting it is a row-local generator
(``posexplode``): no window, no shuffle, and its size is bounded by the row itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _listed(names: DataFrame) -> DataFrame:
    return names.where(F.col("knownForTitles").isNotNull())


def label_pairs(names: DataFrame) -> DataFrame:
    """One (nconst, tconst) row per list entry: split on ',' with no trimming, repeats kept."""
    return _listed(names).select(
        "nconst", F.explode(F.split(F.col("knownForTitles"), ",", -1)).alias("tconst")
    )


def ranked_labels(names: DataFrame) -> DataFrame:
    """One row per list entry with its 0-based position as ``rank_in_known_for``.

    An entry listed twice gives two rows with different ranks; an empty entry is an
    empty-string title; people without a list give no rows.
    """
    return _listed(names).select(
        "nconst",
        F.posexplode(F.split(F.col("knownForTitles"), ",", -1)).alias("rank_in_known_for", "tconst"),
    ).select("nconst", "tconst", F.col("rank_in_known_for").cast("bigint").alias("rank_in_known_for"))


def best_label_ranks(labels: DataFrame) -> DataFrame:
    """The lowest rank of each (nconst, tconst) in the ranked labels: one row per labelled pair."""
    return labels.groupBy("nconst", "tconst").agg(F.min("rank_in_known_for").alias("rank_in_known_for"))


def preview_labels(labels: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` label rows in (nconst, rank) order, for a quick look. A top-n, not a sample."""
    return labels.orderBy("nconst", "rank_in_known_for").limit(n)
