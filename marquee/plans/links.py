"""Ids in the dumps that lead nowhere, which joins would drop or leave empty without a word.

Text compares exactly: case and spaces count. Missing ids are not checked. Every broken id is set
aside with the row that holds it, so that the delivery can be mended at its source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.labels import label_pairs
from marquee.operators.skew import salted_join

NAMES, TITLES = "name_basics.nconst", "title_basics.tconst"
LISTED, CREDITED = "name_basics.knownForTitles", "title_principals.tconst"


def _values(rows: DataFrame, source: str, column: str) -> DataFrame:
    """The ids in ``column`` with the keys of their rows; a key that the table lacks is null."""
    keys = [F.col(k) if k in rows.columns else F.lit(None).cast("string").alias(k) for k in ("nconst", "tconst")]
    return rows.where(F.col(column).isNotNull()).select(F.lit(source).alias("source"), F.col(column).alias("value"), *keys)


def broken_links(names: DataFrame, titles: DataFrame, ratings: DataFrame, principals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How many ids each link checks (``source, target, entries``), and the broken ones.

    A broken id comes as ``source, target, value`` with ``nconst`` and ``tconst`` of its row. An
    entry of a published list is also broken if that person has no credit on the title.
    """
    listed = label_pairs(names).withColumnRenamed("tconst", "value")
    known_titles, known_people = titles.select(F.col("tconst").alias("value")), names.select(F.col("nconst").alias("value"))
    checked = [
        (_values(ratings, "title_ratings.tconst", "tconst"), TITLES, known_titles),
        (_values(principals, CREDITED, "tconst"), TITLES, known_titles),
        (_values(principals, "title_principals.nconst", "nconst"), NAMES, known_people),
        (_values(listed, LISTED, "value"), TITLES, known_titles),
        (_values(listed, LISTED, "value"), CREDITED, principals.select("nconst", F.col("tconst").alias("value"))),
    ]
    entries, broken = [], []
    for rows, target, known in checked:
        entries.append(rows.groupBy("source").agg(F.count(F.lit(1)).alias("entries")).withColumn("target", F.lit(target)))
        if target == CREDITED:
            left = rows.join(known, ["nconst", "value"], "left_anti")
        else:
            # One person or title can hold a large share of the rows.
            left = salted_join(rows, known, "value", "left_anti", spread=["nconst", "tconst"])
        broken.append(left.select("source", F.lit(target).alias("target"), "value", "nconst", "tconst"))
    return reduce(DataFrame.unionByName, entries), reduce(DataFrame.unionByName, broken)


def link_report(entries: DataFrame, broken: DataFrame) -> DataFrame:
    """Per link the ids checked, the broken ones and the distinct broken ones; a link without ids has zeros."""
    links = [
        ("title_ratings.tconst", TITLES), (CREDITED, TITLES), ("title_principals.nconst", NAMES), (LISTED, TITLES), (LISTED, CREDITED),
    ]
    every = entries.sparkSession.createDataFrame(links, "source string, target string")
    counts = broken.groupBy("source", "target").agg(F.count("value").alias("broken"), F.countDistinct("value").alias("broken_ids"))
    return every.join(entries, ["source", "target"], "left").join(counts, ["source", "target"], "left").na.fill(0).select(
        "source", "target", "entries", "broken", "broken_ids"
    )
