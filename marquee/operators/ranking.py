"""Per-person ranking: cohort, top-k, truth sets, overlap counts and the top-k metrics.

Everything here is keyed by person, and one person can hold a large share of all rows, so
no operator gathers a person's rows into one task:

* the top k is a ``row_number() <= k`` filter, which Spark plans as a window group limit:
  each map task keeps at most k rows per person before the shuffle;
* per-person counts are partial aggregations;
* the tables joined by person hold at most one row per person on one side, or at most k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.config import TOP_K
from marquee.operators.skew import salted_join


def per_title(scored: DataFrame, score: str = "pred") -> DataFrame:
    """One row per (person, title): the title's largest score and largest label."""
    return scored.groupBy("nconst", "tconst").agg(
        F.max(score).alias(score), F.max("label").cast("int").alias("label")
    )


def person_label_sums(df: DataFrame) -> DataFrame:
    """Per person: number of rows and the sum of their labels."""
    return df.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("bigint").alias("positives")
    )


def cohort_people(df: DataFrame) -> DataFrame:
    """The people whose labels sum above 0, one row each."""
    return person_label_sums(df).where(F.col("positives") > 0).select("nconst")


def training_cohort(df: DataFrame) -> DataFrame:
    """The rows of people whose labels sum above 0, unchanged; other people's rows are dropped.

    The per-person sums double as the row counts that split a prolific person's rows.
    """
    sums = person_label_sums(df)
    people = sums.where(F.col("positives") > 0).select("nconst")
    spread = ["tconst"] if "tconst" in df.columns else None
    return salted_join(df, people, "nconst", "left_semi", counts=sums, rows="rows", spread=spread)


def top_k(scored: DataFrame, k: int = TOP_K, score: str = "pred", rank_col: str = "rank") -> DataFrame:
    """Each person's ``k`` highest-scored rows, ties broken by ``tconst`` ascending; all rows if fewer.

    Expects at most one row per (person, title); see :func:`per_title`.
    """
    order = Window.partitionBy("nconst").orderBy(F.col(score).desc_nulls_last(), F.col("tconst").asc())
    return scored.withColumn(rank_col, F.row_number().over(order)).where(F.col(rank_col) <= k)


def truth_sets(scored: DataFrame) -> DataFrame:
    """Per person with any label-1 row: their distinct label-1 titles, sorted, and how many there are.

    The set is bounded by the person's published list, so collecting it is safe.
    """
    return (
        scored.where(F.col("label") == 1)
        .groupBy("nconst")
        .agg(F.array_sort(F.collect_set("tconst")).alias("truth"))
        .select("nconst", "truth", F.size("truth").cast("int").alias("truth_size"))
    )


def truth_sizes(titles: DataFrame) -> DataFrame:
    """Per person with any label-1 title: the number of distinct label-1 titles."""
    return (
        titles.where(F.col("label") == 1)
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).cast("int").alias("truth_size"))
    )


def hit_counts(titles: DataFrame, k: int = TOP_K, score: str = "pred") -> DataFrame:
    """Per person with a non-empty truth set: hits = |top-k ∩ truth|, union_size, top_size.

    ``titles`` holds one row per (person, title) with its label and score. A top title is a
    hit exactly when its label is 1, so no sets are materialised.
    """
    top = (
        top_k(titles, k, score)
        .groupBy("nconst")
        .agg(F.sum("label").cast("int").alias("hits"), F.count(F.lit(1)).cast("int").alias("top_size"))
    )
    return top.join(truth_sizes(titles), "nconst", "inner").select(
        "nconst",
        "hits",
        (F.col("top_size") + F.col("truth_size") - F.col("hits")).cast("int").alias("union_size"),
        "top_size",
    )


def accuracy_at_k(titles: DataFrame, k: int = TOP_K, score: str = "pred") -> DataFrame:
    """Mean over people with a non-empty truth set of hits / k (always k); 0.0 when there are none."""
    return hit_counts(titles, k, score).agg(
        F.coalesce(F.avg(F.col("hits") / F.lit(float(k))), F.lit(0.0)).alias(f"accuracy_at_{k}")
    )


def jaccard_at_k(titles: DataFrame, k: int = TOP_K, score: str = "pred") -> DataFrame:
    """Mean over people with a non-empty truth set of |top ∩ truth| / |top ∪ truth|; 0.0 when none."""
    return hit_counts(titles, k, score).agg(
        F.coalesce(F.avg(F.col("hits") / F.col("union_size")), F.lit(0.0)).alias(f"mean_jaccard_at_{k}")
    )


def _person_hits(scored: DataFrame, k: int, score: str, pairs_unique: bool) -> DataFrame:
    """Rows and hits of every person with a known-for title."""
    titles = scored.select("nconst", "tconst", "label", score) if pairs_unique else per_title(scored, score)
    people = person_label_sums(scored).where(F.col("positives") > 0)
    return people.join(hit_counts(titles, k, score), "nconst", "left")


def _report_columns(k: int, people: str) -> list[Column]:
    return [
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias(people),
        F.coalesce(F.avg(F.col("hits") / F.lit(float(k))), F.lit(0.0)).alias(f"accuracy_at_{k}"),
        F.coalesce(F.avg(F.col("hits") / F.col("union_size")), F.lit(0.0)).alias(f"mean_jaccard_at_{k}"),
    ]


def ranking_report(scored: DataFrame, k: int = TOP_K, score: str = "pred", pairs_unique: bool = False) -> DataFrame:
    """The metrics record of a scored candidate set: n_rows, n_actors, accuracy and mean Jaccard at k.

    Rows and people are counted over the training cohort (people whose labels sum above 0);
    the metrics are those of :func:`accuracy_at_k` and :func:`jaccard_at_k`.
    """
    return _person_hits(scored, k, score, pairs_unique).agg(*_report_columns(k, "n_actors"))


def fold_of(folds: int) -> Column:
    """The fold of a person, from a checksum of the id, so that all rows of a person share one."""
    return (F.crc32(F.col("nconst").cast("binary")) % folds).cast("int")


def report_by_fold(scored: DataFrame, folds: int, k: int = TOP_K, score: str = "pred", pairs_unique: bool = False) -> DataFrame:
    """The metrics of :func:`ranking_report` for each fold that has people."""
    per_person = _person_hits(scored, k, score, pairs_unique)
    return per_person.groupBy(fold_of(folds).alias("fold")).agg(*_report_columns(k, "n_people"))
