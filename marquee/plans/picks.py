"""The titles that everyone with a creative credit is most likely known for.

The ranking model is fitted on the people whose published list names one of their credited titles,
and then scores the pairs of all people. Published lists neither filter nor override the picks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import AS_OF_YEAR, CREATIVE_ROLES, MODEL_FEATURES, TOP_K
from marquee.functions.scalars import genre_count, leadness, title_type_flag, years_since_release
from marquee.operators.credits import creative_credits
from marquee.operators.model import RankerFit, fit_ranker
from marquee.operators.ranking import top_k, training_cohort
from marquee.plans.base import credit_groups, known_pairs
from marquee.session import materialize, temporary_tables
from marquee.sources.artefacts import latest_version, publish


def credited_pairs(
    names: DataFrame,
    titles: DataFrame,
    ratings: DataFrame,
    principals: DataFrame,
    roles: Sequence[str] = CREATIVE_ROLES,
    as_of: int = AS_OF_YEAR,
) -> DataFrame:
    """Distinct creative pairs on known titles with the model's features and their label."""
    pairs = known_pairs(credit_groups(creative_credits(principals, roles)), names, titles, ratings, roles)
    return pairs.select(
        "nconst",
        "tconst",
        "primaryTitle",
        F.coalesce("averageRating", F.lit(0.0)).alias("averageRating"),
        F.coalesce("numVotes", F.lit(0).cast("bigint")).alias("numVotes"),
        years_since_release("startYear", as_of).alias("years_since_release"),
        leadness("min_ordering").alias("leadness"),
        title_type_flag("titleType", "movie").alias("is_movie"),
        title_type_flag("titleType", "tvSeries").alias("is_tvseries"),
        genre_count("genres").alias("genre_count"),
        F.col("rank_in_known_for").isNotNull().cast("int").alias("label"),
    )


def known_for_picks(pairs: DataFrame, names: DataFrame, fit: RankerFit | None = None, k: int = TOP_K) -> tuple[DataFrame, RankerFit]:
    """Each person's ``k`` pairs with the highest log-odds of being known for, and the model used.

    ``pairs`` are those of :func:`credited_pairs`. Without ``fit`` the model is fitted on the
    people who have a label-1 pair; a single class among their pairs is an error.
    """
    pairs = materialize(pairs, "credited_pairs")
    if fit is None:
        cohort = training_cohort(pairs.select("nconst", "tconst", "label", *MODEL_FEATURES))
        fit = fit_ranker(materialize(cohort.drop("nconst", "tconst"), "picks_cohort"), MODEL_FEATURES)
    top = top_k(fit.score(pairs, log_odds="log_odds"), k, "log_odds")
    named = top.join(names.select("nconst", "primaryName"), "nconst", "left")
    return named.select("nconst", "primaryName", F.col("rank").cast("int").alias("rank"), "tconst", "primaryTitle", "pred"), fit


def changed_picks(old: DataFrame, new: DataFrame) -> DataFrame:
    """The picks whose rank differs, with both ranks; one is null where the title isn't a pick."""
    before = old.select("nconst", "tconst", F.col("rank").alias("old_rank"))
    after = new.select("nconst", "tconst", F.col("rank").alias("new_rank"))
    both = before.join(after, ["nconst", "tconst"], "full")
    return both.where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))


@temporary_tables()
def update_picks(spark: SparkSession, pairs: DataFrame, names: DataFrame, out: str, refit: bool = False) -> DataFrame:
    """Write everyone's picks for a new delivery below ``out`` and return what changed since the last one.

    The ranker saved there scores the new pairs; one is fitted and saved only if there is none, or with
    ``refit``. On the first delivery every pick is a change.
    """
    ranker, saved_picks = f"{out}/ranker", f"{out}/known_for_picks.parquet"
    saved, before = latest_version(spark, ranker), latest_version(spark, saved_picks)
    fit = RankerFit.from_table(spark.read.parquet(saved)) if saved and not refit else None
    picks, used = known_for_picks(pairs, names, fit)
    if fit is None:
        publish(used.table(spark), ranker)
    new = publish(picks, saved_picks)
    return changed_picks(spark.read.parquet(before) if before else new.where("false"), new)
