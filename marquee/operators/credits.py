"""Credit filters and per-pair / per-title credit aggregates.

The credit table is the largest input, so each operator here either filters (pushed into
the scan) or aggregates with map-side partial aggregation before the shuffle. Grouping keys
are the (person, title) pair or the title, never the person alone: one person can hold a
large share of all credits, but their credits spread over many titles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.config import CAST_ROLES, CREATIVE_ROLES

PAIR = ("nconst", "tconst")


def credits_in_roles(principals: DataFrame, roles: Sequence[str] | None) -> DataFrame:
    """Credits whose category is exactly one of ``roles``; ``None`` keeps every credit.

    The match is case-sensitive and a NULL category never matches a role list.
    """
    if roles is None:
        return principals
    return principals.where(F.col("category").isin(list(roles)))


def creative_credits(principals: DataFrame, roles: Sequence[str] = CREATIVE_ROLES) -> DataFrame:
    """Credits in the creative roles with billing parsed; repeated rows stay repeated."""
    return credits_in_roles(principals, roles).select("tconst", "nconst", "category", "ordering")


def cast_credits(principals: DataFrame, roles: Sequence[str] = CAST_ROLES) -> DataFrame:
    """Credits in the cast roles with billing parsed; repeated rows stay repeated."""
    return credits_in_roles(principals, roles).select("tconst", "nconst", "category", "ordering")


def min_billing(principals: DataFrame, roles: Sequence[str] | None = None) -> DataFrame:
    """Best (lowest) billing of each person on each title over the credits in ``roles``.

    NULL billings are ignored; a pair whose billings are all NULL gets NULL. 0 is a valid
    billing and the lowest. ``roles=None`` takes every credit, NULL category included.
    """
    return (
        credits_in_roles(principals, roles)
        .groupBy("nconst", "tconst")
        .agg(F.min("ordering").alias("min_ordering"))
    )


def same_job_counts(credits: DataFrame) -> DataFrame:
    """Credit rows (not distinct people) per title and exact category."""
    return credits.groupBy("tconst", "category").agg(F.count(F.lit(1)).alias("same_job_count_on_title"))
