"""Title attributes and title-level features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.config import AS_OF_YEAR
from marquee.functions.scalars import genre_count, log_votes, popularity_score, recency, title_type_flag


def title_features(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every title with its rating and vote count; unrated titles keep NULLs, ratings of unknown titles drop."""
    return titles.select("tconst", "primaryTitle", "titleType", "startYear", "genres").join(
        ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left"
    )


def title_recency(titles: DataFrame, as_of: int = AS_OF_YEAR) -> DataFrame:
    """Age of each title in years relative to ``as_of``."""
    return titles.select("tconst", recency("startYear", as_of).alias("recency"))


def title_popularity(features: DataFrame) -> DataFrame:
    """ln(1 + votes) and rating x ln(1 + votes) for each title."""
    return features.select(
        "tconst",
        log_votes("numVotes").alias("log_numVotes"),
        popularity_score("averageRating", "numVotes").alias("popularity_score"),
    )


def title_type_flags(titles: DataFrame) -> DataFrame:
    """Exact-match movie and TV-series indicators."""
    return titles.select(
        "tconst",
        title_type_flag("titleType", "movie").alias("is_movie"),
        title_type_flag("titleType", "tvSeries").alias("is_tvseries"),
    )


def title_genre_counts(titles: DataFrame) -> DataFrame:
    """Number of listed genres of each title."""
    return titles.select("tconst", genre_count("genres").alias("genre_count"))
