"""Joins that stay balanced when one key holds a large share of the rows.

A large table joined on a key to a table with at most one row per key (people, nodes)
puts every row of a hot key into one task. Spark's adaptive skew handling only splits a
join whose both inputs come straight from a shuffle; a per-key table that is itself an
aggregate of the same key reuses that aggregate's shuffle, so it is never split. Here the
hot keys are found from per-key row counts and split explicitly:

* a key is hot when it holds more than ``total / max_hot_keys`` rows, so at most
  ``max_hot_keys`` keys are hot and the table of hot keys is small by construction;
* each hot key gets ``ceil(rows / threshold)`` salts; its large-side rows are spread over
  them by a hash of their other columns, and its one small-side row is copied once per salt;
* cold keys keep salt 0, so the small side grows by at most about ``2 * max_hot_keys`` rows.

The result is exactly the plain join; only the work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1024

_ROWS = "__key_rows"
_SALTS = "__salts"
_SALT = "__salt"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def key_counts(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows per key, as :func:`salted_join` expects them."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias(_ROWS))


def hot_keys(
    counts: DataFrame, key: str | Sequence[str], rows: str = _ROWS, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """The keys holding more than 1 / ``max_hot_keys`` of all rows, with their number of salts.

    At most ``max_hot_keys`` keys can pass the threshold, which bounds the result's size.
    """
    total = counts.agg(F.sum(rows)).scalar()
    threshold = F.greatest(F.lit(1), F.ceil(total / F.lit(max_hot_keys)))
    return counts.where(F.col(rows) > threshold).select(
        *_keys(key), F.ceil(F.col(rows) / threshold).cast("int").alias(_SALTS)
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    rows: str = _ROWS,
    spread: Sequence[str] | None = None,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` spread over several tasks.

    ``small`` must hold at most one row per key. ``counts`` gives the rows per key of
    ``big`` in column ``rows`` (computed when omitted); ``spread`` are the ``big`` columns
    hashed to pick a salt (default: all but the key). ``how`` is inner, left, left_semi or
    left_anti.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a salted join: {how}")
    keys = _keys(key)
    if counts is None:
        counts = key_counts(big, keys)
        rows = _ROWS
    hot = F.broadcast(hot_keys(counts.select(*keys, F.col(rows).alias(_ROWS)), keys, _ROWS, max_hot_keys))
    spread_cols = list(spread) if spread else [c for c in big.columns if c not in keys]
    salt = F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.col(_SALTS))
    )
    big_salted = big.join(hot, keys, "left").withColumn(_SALT, salt.cast("int")).drop(_SALTS)
    copies = F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - F.lit(1))
    small_salted = small.join(hot, keys, "left").withColumn(_SALT, F.explode(copies)).drop(_SALTS)
    return big_salted.join(small_salted, [*keys, _SALT], how).drop(_SALT)
