"""Column -> Column building blocks. All of them are built-in Spark expressions."""

from marquee.functions.parsing import parse_double, parse_int, parse_long
from marquee.functions.scalars import (
    billing_prominence,
    genre_count,
    genre_flag,
    inverse_or_zero,
    leadness,
    log_votes,
    popularity_score,
    recency,
    title_type_flag,
    years_since_release,
)

__all__ = [
    "billing_prominence",
    "genre_count",
    "genre_flag",
    "inverse_or_zero",
    "leadness",
    "log_votes",
    "parse_double",
    "parse_int",
    "parse_long",
    "popularity_score",
    "recency",
    "title_type_flag",
    "years_since_release",
]
