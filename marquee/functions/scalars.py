"""Scalar features of credits and titles, as Spark Column expressions.

Each one is NULL-safe: a missing input gives the documented default rather than NULL,
and divisions never raise under ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.config import AS_OF_YEAR


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inverse_or_zero(c: Column | str) -> Column:
    """1 / c as a double; 0.0 when c is NULL or 0."""
    return F.coalesce(F.try_divide(F.lit(1.0), _as_column(c).cast("double")), F.lit(0.0))


def leadness(min_ordering: Column | str) -> Column:
    """Inverse best billing: top billing (1) gives 1.0; missing or 0 billing gives 0.0."""
    return inverse_or_zero(min_ordering)


def billing_prominence(same_job_count: Column | str) -> Column:
    """Inverse number of same-category credits on the title; 0.0 when the count is 0 or NULL."""
    return inverse_or_zero(same_job_count)


def recency(start_year: Column | str, as_of: int = AS_OF_YEAR) -> Column:
    """Years from release to ``as_of`` as a double; an unknown year counts as 0, future years are negative."""
    year = _as_column(start_year)
    return (F.lit(as_of) - F.coalesce(year, F.lit(as_of))).cast("double")


def years_since_release(start_year: Column | str, as_of: int = AS_OF_YEAR) -> Column:
    """The candidate table's name for :func:`recency`; the same value."""
    return recency(start_year, as_of)


def log_votes(num_votes: Column | str) -> Column:
    """ln(1 + votes) as a double, missing votes counting as 0."""
    return F.log1p(F.coalesce(_as_column(num_votes), F.lit(0)).cast("double"))


def popularity_score(average_rating: Column | str, num_votes: Column | str) -> Column:
    """Rating (missing as 0.0) times ln(1 + votes)."""
    rating = F.coalesce(_as_column(average_rating).cast("double"), F.lit(0.0))
    return rating * log_votes(num_votes)


def title_type_flag(title_type: Column | str, value: str) -> Column:
    """1 when the title type is exactly ``value`` (case and spaces matter), else 0; NULL gives 0."""
    return _as_column(title_type).eqNullSafe(F.lit(value)).cast("int")


def genre_count(genres: Column | str) -> Column:
    """Number of listed genres: commas + 1, or 0 when the list is NULL. Entries are not checked."""
    g = _as_column(genres)
    return F.coalesce(F.regexp_count(g, F.lit(",")) + F.lit(1), F.lit(0)).cast("int")


def genre_flag(genres: Column | str, genre: str) -> Column:
    """1 when ``genre`` occurs in the list as a whole word (case-sensitive), else 0.

    A word-boundary match rather than list membership: ``Docu-Drama`` also counts as ``Drama``.
    """
    pattern = r"\b" + re.escape(genre) + r"\b"
    return F.coalesce(_as_column(genres), F.lit("")).rlike(pattern).cast("int")
