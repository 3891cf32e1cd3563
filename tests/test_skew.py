"""A join with a hot key gives the plain join's rows, spread over several tasks."""

from __future__ import annotations

from collections import Counter

import pytest

from marquee.operators.skew import hot_keys, key_counts, salted_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_joins_like_a_plain_join(spark, how):
    # Made-up rows: one key holds nine tenths of them, and some have none.
    rows = [("hot" if k % 10 else None if k % 20 else f"k{k}", k) for k in range(2000)]
    big = spark.createDataFrame(rows, "key string, n int")
    small = spark.createDataFrame([("hot", 1), ("k20", 2), ("other", 3)], "key string, v int")
    joined = salted_join(big, small, "key", how, max_hot_keys=8)
    assert joined.columns == big.join(small, "key", how).columns
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, big.join(small, "key", how).collect()))
    hot = {r[0]: r[1] for r in hot_keys(key_counts(big, "key"), "key", max_hot_keys=8).collect()}
    assert set(hot) == {"hot"} and hot["hot"] > 1
