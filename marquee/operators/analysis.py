"""Exploratory analyses of the candidate table and the rankings.

Each is a Spark aggregation. The one analysis that needs a global order (deciles of people
by filmography size) gets its positions from range partitioning and per-partition counts,
not from a window over the whole table, which would move every row into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.config import TOP_K
from marquee.operators.ranking import hit_counts, top_k
from marquee.operators.skew import salted_join
from marquee.session import materialize

DISTRIBUTION_FEATURES: tuple[str, ...] = ("numVotes", "averageRating", "years_since_release")


def feature_distributions(table: DataFrame, features: Sequence[str] = DISTRIBUTION_FEATURES, bins: int = 10) -> DataFrame:
    """Equal-width histograms: per feature and bin 1..bins, the bin's bounds and row count.

    Bin of v = 1 + floor((v - lo) / width), with v = hi in the last bin; when hi = lo every
    row is in bin 1. Empty bins are listed with 0 rows. NULL values are not counted.
    """
    stacked = table.select(
        F.stack(
            F.lit(len(features)), *[x for f in features for x in (F.lit(f), F.col(f).cast("double"))]
        ).alias("feature", "value")
    ).where(F.col("value").isNotNull())
    bounds = stacked.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("value") - F.col("lo")) / width).cast("int") + F.lit(1)
    binned = (
        stacked.join(F.broadcast(bounds), "feature")
        .select(
            "feature",
            F.when(F.col("hi") == F.col("lo"), F.lit(1))
            .otherwise(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)))
            .alias("bin"),
        )
        .groupBy("feature", "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = bounds.select("feature", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(binned, ["feature", "bin"], "left").select(
        "feature",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - F.lit(1)) * width).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def labels_by_title_type(table: DataFrame) -> DataFrame:
    """Positive and negative rows per exact title type; NULL is its own group."""
    return table.groupBy("titleType").agg(
        F.count(F.when(F.col("label") == 1, F.lit(1))).cast("bigint").alias("positives"),
        F.count(F.when(F.col("label") == 0, F.lit(1))).cast("bigint").alias("negatives"),
    )


def case_studies(
    titles: DataFrame,
    labels: DataFrame,
    people: DataFrame | None = None,
    k: int = TOP_K,
    score: str = "pred",
) -> DataFrame:
    """For each chosen person, the published list beside the model's top k, aligned by title.

    ``titles`` holds one scored row per (person, title); ``labels`` are the ranked known-for
    rows; ``people`` (default: everyone with a label-1 title) selects whom to show.
    """
    if people is None:
        people = titles.where(F.col("label") == 1).select("nconst").distinct()
    chosen = salted_join(titles, people.select("nconst").distinct(), "nconst", "left_semi", spread=["tconst"])
    published = (
        labels.join(people, "nconst", "left_semi")
        .groupBy("nconst", "tconst")
        .agg(F.min("rank_in_known_for").alias("published_rank"))
    )
    top = top_k(chosen, k, score).select("nconst", "tconst", F.col("rank").cast("int").alias("model_rank"))
    both = published.join(top, ["nconst", "tconst"], "full_outer")
    return both.join(chosen.select("nconst", "tconst", score), ["nconst", "tconst"], "left").select(
        "nconst", "tconst", "published_rank", "model_rank", F.col(score).alias("pred")
    )


def global_positions(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``position``: the 0-based row number in ``order`` across the whole table.

    Rows are range-partitioned on ``order``; each partition's row count gives its offset
    (a table with one row per partition), and rows are numbered within their partition.
    ``order`` must identify rows uniquely for positions to be deterministic.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id()), "ranged")
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__part").orderBy(*order)
    numbered = ranged.withColumn("__local", F.row_number().over(within) - F.lit(1))
    return (
        numbered.join(F.broadcast(offsets), "__part")
        .withColumn("position", F.col("__offset") + F.col("__local"))
        .drop("__part", "__offset", "__local")
    )


def accuracy_by_decile(titles: DataFrame, k: int = TOP_K, tiles: int = 10, score: str = "pred") -> DataFrame:
    """Mean top-k accuracy by tile of people ordered by (candidate titles, nconst).

    ``titles`` holds one scored row per (person, title). People without a label-1 title are
    not counted. With P people the first P mod ``tiles`` tiles hold one more person.
    """
    sizes = titles.groupBy("nconst").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    people = hit_counts(titles, k, score).select("nconst", "hits").join(sizes, "nconst")
    positioned = global_positions(people, ["size", "nconst"])
    total = positioned.agg(F.count(F.lit(1))).scalar()
    per_tile = F.floor(total / F.lit(tiles))
    extra = total - per_tile * F.lit(tiles)
    big = per_tile + F.lit(1)
    pos = F.col("position")
    tile = F.when(pos < extra * big, F.floor(pos / big) + F.lit(1)).otherwise(
        extra + F.floor((pos - extra * big) / per_tile) + F.lit(1)
    )
    return (
        positioned.withColumn("decile", tile.cast("int"))
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("people"),
            F.min("size").cast("bigint").alias("min_size"),
            F.max("size").cast("bigint").alias("max_size"),
            F.avg(F.col("hits") / F.lit(float(k))).alias("accuracy"),
        )
    )


def known_for_coverage(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per person with a published list: how many listed titles are among their candidates.

    ``labels`` are known-for label rows and ``candidates`` the candidate pairs. A listed title
    that is not a candidate can never be ranked, so ``coverage`` bounds the top-k accuracy
    any ranker over the candidates can reach for that person.
    """
    listed = labels.select("nconst", "tconst").where(F.col("tconst") != "").distinct()
    offered = candidates.select("nconst", "tconst").distinct().withColumn("__candidate", F.lit(1))
    return (
        listed.join(offered, ["nconst", "tconst"], "left")
        .groupBy("nconst")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("listed"),
            F.count(F.col("__candidate")).cast("bigint").alias("among_candidates"),
        )
        .withColumn("coverage", F.col("among_candidates") / F.col("listed"))
    )


def scores_by_title_type(scored: DataFrame, k: int = TOP_K, score: str = "pred") -> DataFrame:
    """Per exact title type: how the scores of a ranker treat that kind of title.

    ``scored`` holds one row per (person, title) with ``titleType``, ``label`` and ``score``.
    Returns the candidates of the type, the known-for ones among them, the mean score overall
    and over known-for and other candidates, how many of the people's top-k picks are of the
    type and the share of those picks that are known-for titles (NULL when it is never
    picked). NULL is its own title type. Both aggregates hold one row per type, so the final
    join is between two small tables.
    """
    is_known = F.col("label") == 1
    overall = scored.groupBy("titleType").agg(
        F.count(F.lit(1)).cast("bigint").alias("candidates"),
        F.count(F.when(is_known, F.lit(1))).cast("bigint").alias("known_for"),
        F.avg(score).alias("mean_score"),
        F.avg(F.when(is_known, F.col(score))).alias("mean_score_known_for"),
        F.avg(F.when(~is_known, F.col(score))).alias("mean_score_other"),
    )
    picks = (
        top_k(scored, k, score)
        .groupBy("titleType")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("top_picks"),
            F.count(F.when(is_known, F.lit(1))).cast("bigint").alias("top_hits"),
        )
        .withColumnRenamed("titleType", "__type")
    )
    joined = overall.join(picks, overall["titleType"].eqNullSafe(picks["__type"]), "left")
    top_picks = F.coalesce(F.col("top_picks"), F.lit(0)).cast("bigint")
    top_hits = F.coalesce(F.col("top_hits"), F.lit(0)).cast("bigint")
    return joined.select(
        "titleType",
        "candidates",
        "known_for",
        "mean_score",
        "mean_score_known_for",
        "mean_score_other",
        top_picks.alias("top_picks"),
        top_hits.alias("top_hits"),
        F.when(top_picks > 0, top_hits / top_picks).alias("top_hit_rate"),
    )


def compare_top_k(
    first: DataFrame, second: DataFrame, k: int = TOP_K, score: str = "pred", names: tuple[str, str] = ("first", "second")
) -> DataFrame:
    """Per person, the top-k hits of two rankers over the same labelled candidates side by side.

    ``first`` and ``second`` hold one row per (person, title) with ``label`` and ``score``.
    Returns, for every person with a known-for candidate in either, the size of that truth
    set, each ranker's hits among its top k (``<name>_hits``) and the first's gain over the
    second. Both sides are per-person aggregates, so the join is one row per person each.
    """
    a, b = names

    def hits(df: DataFrame, name: str) -> DataFrame:
        return hit_counts(df, k, score).select(
            "nconst",
            (F.col("union_size") + F.col("hits") - F.col("top_size")).alias(f"__truth_{name}"),
            F.col("hits").alias(f"{name}_hits"),
        )

    joined = hits(first, a).join(hits(second, b), "nconst", "full_outer")
    first_hits = F.coalesce(F.col(f"{a}_hits"), F.lit(0))
    second_hits = F.coalesce(F.col(f"{b}_hits"), F.lit(0))
    return joined.select(
        "nconst",
        F.coalesce(F.col(f"__truth_{a}"), F.col(f"__truth_{b}")).cast("int").alias("truth_size"),
        first_hits.cast("int").alias(f"{a}_hits"),
        second_hits.cast("int").alias(f"{b}_hits"),
        (first_hits - second_hits).cast("int").alias("hit_gain"),
    )
