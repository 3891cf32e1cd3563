"""The labelled candidate table (``modeling_table``): the ranking model's training input.

One row per distinct (person, title) pair with a cast credit, whether or not the title is
known, with the title's attributes, simple features and the known-for label.

The pair set and its best billing over *all* categories come out of a single partial
aggregation of the credits: a pair is a candidate when any of its credits is a cast credit.
The result is written, since the imputed billing needs the largest one of all pairs, so the
credits are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.config import AS_OF_YEAR, CAST_ROLES
from marquee.functions.scalars import genre_count, inverse_or_zero, title_type_flag, years_since_release
from marquee.operators.labels import label_pairs
from marquee.operators.skew import salted_join
from marquee.operators.titles import title_features
from marquee.session import materialize

def cast_pair_billing(principals: DataFrame, roles: Sequence[str] = CAST_ROLES) -> DataFrame:
    """Distinct cast pairs with their lowest billing over every credit of the pair, any category."""
    is_cast = F.coalesce(F.col("category").isin(list(roles)), F.lit(False))
    return (
        principals.groupBy("nconst", "tconst")
        .agg(F.min("ordering").alias("min_ordering"), F.max(is_cast).alias("has_cast_credit"))
        .where(F.col("has_cast_credit"))
        .drop("has_cast_credit")
    )


def candidate_pairs(
    principals: DataFrame, titles: DataFrame, ratings: DataFrame, roles: Sequence[str] = CAST_ROLES
) -> DataFrame:
    """Distinct cast pairs with best billing over all roles and the title's attributes; unknown titles kept."""
    pairs = materialize(cast_pair_billing(principals, roles), "cast_pairs")
    return salted_join(pairs, title_features(titles, ratings), "tconst", "left", spread=["nconst"]).select(
        "nconst",
        "tconst",
        "min_ordering",
        "primaryTitle",
        "titleType",
        "startYear",
        "genres",
        "averageRating",
        "numVotes",
    )


def imputed_billing(pairs: DataFrame, billing: str = "min_ordering", gap: int = 5) -> Column:
    """Billing with NULL replaced by ``gap`` past the largest billing over ``pairs``.

    The maximum is a scalar subquery, evaluated once by Spark; NULL when every billing is NULL.
    """
    largest = pairs.agg(F.max(billing)).scalar()
    return F.coalesce(F.col(billing), largest + F.lit(gap))


def leadness_imputed(pairs: DataFrame, billing: str = "min_ordering") -> DataFrame:
    """Inverse billing of each pair, missing billing imputed by :func:`imputed_billing`; 0 billing gives 0.0."""
    return pairs.select("nconst", "tconst", inverse_or_zero(imputed_billing(pairs, billing)).alias("leadness"))


def labelled_cast_pairs(
    names: DataFrame, titles: DataFrame, ratings: DataFrame, principals: DataFrame, roles: Sequence[str] = CAST_ROLES
) -> DataFrame:
    """Distinct cast pairs with best billing over all roles, the title's attributes and the known-for label.

    Credits and list entries are dealt to tasks by title once; the pairs, their labels and the
    attributes are all found there.
    """
    entries = label_pairs(names).where(F.col("nconst").isNotNull()).withColumn("label", F.lit(1))
    credits = principals.select("nconst", "tconst", "ordering", F.col("category").isin(list(roles)).alias("is_cast"))
    pairs = (
        credits.unionByName(entries, allowMissingColumns=True)
        .repartition("tconst")
        .groupBy("nconst", "tconst")
        .agg(F.min("ordering").alias("min_ordering"), F.max("is_cast").alias("is_cast"), F.max("label").alias("label"))
        .where("is_cast")
        .drop("is_cast")
    )
    return pairs.join(title_features(titles, ratings), "tconst", "left")


def modeling_table(
    names: DataFrame,
    titles: DataFrame,
    ratings: DataFrame,
    principals: DataFrame,
    roles: Sequence[str] = CAST_ROLES,
    as_of: int = AS_OF_YEAR,
) -> DataFrame:
    """The labelled distinct cast-pair table with title attributes and simple features."""
    pairs = materialize(labelled_cast_pairs(names, titles, ratings, principals, roles), "cast_pairs")
    return pairs.select(
        "nconst",
        "tconst",
        "primaryTitle",
        "titleType",
        "startYear",
        "genres",
        F.coalesce(F.col("averageRating"), F.lit(0.0)).alias("averageRating"),
        F.coalesce(F.col("numVotes"), F.lit(0).cast("bigint")).alias("numVotes"),
        years_since_release("startYear", as_of).alias("years_since_release"),
        inverse_or_zero(imputed_billing(pairs)).alias("leadness"),
        title_type_flag("titleType", "movie").alias("is_movie"),
        title_type_flag("titleType", "tvSeries").alias("is_tvseries"),
        genre_count("genres").alias("genre_count"),
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"),
    )
