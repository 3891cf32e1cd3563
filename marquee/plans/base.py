"""The labelled creative-credit table (``modeling_base``).

One row per creative credit on a known title, for people who have at least one of their
published "known for" titles among those credits, with the title's attributes, the pair's
best billing, the number of same-category credits on the title and the known-for label.

Plan shape, chosen so that the credits are moved as seldom as possible:

* Credits and known-for entries are dealt to tasks by title once. Best billing, labels, job counts
  and title attributes are all found there, and the distinct pairs are written with them.
* The people to keep are decided on these pairs. One person can hold a large share of all
  credits, so the join with them splits hot keys (:mod:`marquee.operators.skew`), using
  per-person counts the plan computes anyway. Repeated credits are repeated again at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.config import CREATIVE_ROLES
from marquee.operators.credits import creative_credits
from marquee.operators.labels import ranked_labels
from marquee.operators.skew import salted_join
from marquee.operators.titles import title_features
from marquee.operators.vectors import COSTAR_FEATURES, attach_costar_features, costar_features, vector_columns
from marquee.session import materialize
from marquee.sources.dumps import TYPED_DUMPS_SQL


def credit_groups(credits: DataFrame) -> DataFrame:
    """The columns of the credits that :func:`known_pairs` groups by person and title."""
    return credits.select("nconst", "tconst", "category", "ordering")


def known_pairs(
    groups: DataFrame,
    names: DataFrame,
    titles: DataFrame,
    ratings: DataFrame | None = None,
    roles: Sequence[str] = CREATIVE_ROLES,
) -> DataFrame:
    """Distinct credited pairs on known titles with best billing, credit rows and lowest known-for rank.

    ``jobs`` holds, per category of the pair, its credit rows and those of the whole title. With
    ``ratings`` the title's attributes follow.
    """
    entries = ranked_labels(names).where(F.col("nconst").isNotNull())
    counts = [f"__rows_{i}" for i in range(len(roles))]
    pairs = (
        groups.unionByName(entries, allowMissingColumns=True)
        .repartition("tconst")
        .groupBy("nconst", "tconst")
        .agg(
            F.min("ordering").alias("min_ordering"),
            F.min("rank_in_known_for").alias("rank_in_known_for"),
            F.count("category").alias("credit_rows"),
            *[F.count_if(F.col("category") == role).alias(n) for role, n in zip(roles, counts)],
        )
        .where(F.col("credit_rows") > 0)
    )
    on_title = Window.partitionBy("tconst")
    jobs = F.array(
        *[
            F.struct(F.lit(role).alias("category"), F.col(n).alias("repeats"), F.sum(n).over(on_title).alias("same_job_count_on_title"))
            for role, n in zip(roles, counts)
        ]
    )
    pairs = pairs.select("*", F.filter(jobs, lambda job: job["repeats"] > 0).alias("jobs")).drop(*counts)
    if ratings is None:
        return pairs.join(titles.select("tconst"), "tconst", "left_semi")
    return pairs.join(title_features(titles, ratings), "tconst")


def labelled_pairs(
    groups: DataFrame,
    names: DataFrame,
    titles: DataFrame,
    ratings: DataFrame | None = None,
    roles: Sequence[str] = CREATIVE_ROLES,
) -> DataFrame:
    """The pairs of :func:`known_pairs`, written once: the cohort, its hot keys and the credit rows all read them."""
    return materialize(known_pairs(groups, names, titles, ratings, roles), "labelled_pairs")


def person_pair_counts(pairs: DataFrame) -> DataFrame:
    """Per person: distinct credited pairs and labelled credit rows (positives)."""
    labelled_rows = F.when(F.col("rank_in_known_for").isNotNull(), F.col("credit_rows")).otherwise(F.lit(0))
    return pairs.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("pair_rows"), F.sum(labelled_rows).cast("bigint").alias("positives")
    )


def labelled_people(pairs: DataFrame) -> DataFrame:
    """People with at least one labelled credit, and how many labelled credit rows they have."""
    return person_pair_counts(pairs).where(F.col("positives") >= 1).select("nconst", "positives")


def _job_rows(pairs: DataFrame) -> DataFrame:
    """One row per pair of a known person and category, with its number of credit rows in ``repeats``."""
    return pairs.where(F.col("nconst").isNotNull()).select("*", F.inline("jobs")).drop("jobs")


def _repeated(rows: DataFrame) -> DataFrame:
    """One row per credit of :func:`_job_rows`."""
    return rows.withColumn("repeats", F.explode(F.sequence(F.lit(1).cast("bigint"), "repeats")))


def labelled_credits(
    names: DataFrame,
    titles: DataFrame,
    ratings: DataFrame,
    principals: DataFrame,
    roles: Sequence[str] = CREATIVE_ROLES,
) -> DataFrame:
    """Every creative credit on a known title with billing, job count and label, before the cohort filter."""
    pairs = labelled_pairs(credit_groups(creative_credits(principals, roles)), names, titles, roles=roles)
    return _repeated(_job_rows(pairs)).select(
        "nconst",
        "tconst",
        "category",
        "min_ordering",
        "same_job_count_on_title",
        F.col("rank_in_known_for").isNotNull().cast("int").alias("label"),
        "rank_in_known_for",
    )


def modeling_base(
    names: DataFrame,
    titles: DataFrame,
    ratings: DataFrame,
    principals: DataFrame,
    roles: Sequence[str] = CREATIVE_ROLES,
) -> DataFrame:
    """The labelled credit table of the people with at least one labelled creative credit."""
    pairs = labelled_pairs(credit_groups(creative_credits(principals, roles)), names, titles, ratings, roles)
    counts = person_pair_counts(pairs)
    people = (
        counts.where(F.col("positives") >= 1)
        .select("nconst")
        .join(names.select("nconst", "primaryName"), "nconst", "left")
    )
    rows = salted_join(_job_rows(pairs), people, "nconst", "inner", counts=counts, rows="pair_rows", spread=["tconst"])
    return _base_rows(rows)


def _base_rows(rows: DataFrame, *others: str) -> DataFrame:
    """The labelled credit table from its rows by pair and category, followed by ``others``."""
    return _repeated(rows).select(
        "nconst",
        "primaryName",
        "tconst",
        "primaryTitle",
        "titleType",
        "startYear",
        "genres",
        F.coalesce(F.col("averageRating"), F.lit(0.0)).alias("averageRating"),
        F.coalesce(F.col("numVotes"), F.lit(0).cast("bigint")).alias("numVotes"),
        "category",
        "min_ordering",
        "same_job_count_on_title",
        F.col("rank_in_known_for").isNotNull().cast("int").alias("label"),
        "rank_in_known_for",
        *others,
    )


def modeling_base_with_costars(
    names: DataFrame,
    titles: DataFrame,
    ratings: DataFrame,
    principals: DataFrame,
    edges: DataFrame,
    vectors: DataFrame,
    roles: Sequence[str] = CREATIVE_ROLES,
) -> DataFrame:
    """:func:`modeling_base` with each pair's co-star features.

    The pairs travel without names and title attributes. Names join the vectors on their way to the
    titles, and the attributes are added there, so that the wide rows are never shuffled.
    """
    pairs = labelled_pairs(credit_groups(creative_credits(principals, roles)), names, titles, roles=roles)
    pairs = pairs.where(F.col("nconst").isNotNull())
    # A list, since a person's vector must stay one row even if the person has several.
    people = (
        labelled_people(pairs)
        .join(names.select("nconst", "primaryName"), "nconst")
        .groupBy("nconst")
        .agg(F.collect_list(F.struct("primaryName")).alias("people"))
    )
    costar = costar_features(
        pairs,
        edges,
        vectors.join(people, "nconst", "full"),
        vector_columns(vectors),
        kept=["min_ordering", "rank_in_known_for", "jobs", "people"],
    )
    # People without a labelled credit have no list and end here.
    named = costar.select("*", F.inline("people")).drop("people")
    rows = _job_rows(named.join(title_features(titles, ratings), "tconst"))
    finished = attach_costar_features(_base_rows(rows, *COSTAR_FEATURES))
    return finished.select("nconst", "tconst", *[c for c in finished.columns if c not in ("nconst", "tconst")])


# DuckDB SQL for the same tables, over views of the raw dumps: the known-for label rows, the
# creative credits with their per-pair and per-(title, category) aggregates, and the label.
KNOWN_FOR_LABELS_CTE = r"""
known_for_lists AS (
  SELECT nconst, string_split(knownForTitles, ',') AS entries FROM names WHERE knownForTitles IS NOT NULL
),
known_for_labels AS (
  SELECT nconst, unnest(entries) AS tconst, CAST(unnest(range(len(entries))) AS BIGINT) AS rank_in_known_for
  FROM known_for_lists
)"""

# Window aggregates put each credit's billing and job count beside it; the label is whether the
# title occurs in the person's own list.
LABELLED_CREDITS_CTE = r"""
listed AS (
  SELECT nconst, map_from_entries(list((tconst, place))) AS places
  FROM (SELECT nconst, tconst, min(rank_in_known_for) AS place FROM known_for_labels GROUP BY ALL)
  GROUP BY nconst
),
labelled AS (
  SELECT nconst, tconst, category,
         min(ordering) OVER (PARTITION BY nconst, tconst) AS min_ordering,
         count(*) OVER (PARTITION BY tconst, category) AS same_job_count_on_title,
         CAST(places[tconst] IS NOT NULL AS INTEGER) AS label,
         places[tconst] AS rank_in_known_for
  FROM principals LEFT JOIN listed USING (nconst)
  WHERE category IN ('actor', 'actress', 'self', 'director', 'writer', 'producer')
    AND tconst IN (SELECT tconst FROM titles)
)"""

# Every creative credit on a known title, labelled, before the cohort filter.
LABELLED_CREDITS_SQL = f"""
WITH {TYPED_DUMPS_SQL.strip()},
{KNOWN_FOR_LABELS_CTE.strip()},
{LABELLED_CREDITS_CTE.strip()}
SELECT nconst, tconst, category, min_ordering, same_job_count_on_title, label, rank_in_known_for FROM labelled
"""

# People with at least one labelled creative credit on a known title.
LABELLED_PEOPLE_SQL = f"""
WITH {TYPED_DUMPS_SQL.strip()},
{KNOWN_FOR_LABELS_CTE.strip()},
{LABELLED_CREDITS_CTE.strip()}
SELECT nconst, CAST(sum(label) AS BIGINT) AS positives FROM labelled GROUP BY nconst HAVING sum(label) >= 1
"""

MODELING_BASE_CTE = r"""
modeling_base AS (
  SELECT nconst, (SELECT any_value(primaryName) FROM names n WHERE n.nconst = labelled.nconst) AS primaryName,
         tconst, primaryTitle, titleType, startYear, genres,
         ifnull(averageRating, 0.0) AS averageRating, ifnull(numVotes, 0) AS numVotes,
         category, min_ordering, same_job_count_on_title, label, rank_in_known_for
  FROM (FROM labelled QUALIFY bool_or(label = 1) OVER (PARTITION BY nconst)) labelled
  JOIN titles USING (tconst) LEFT JOIN ratings USING (tconst)
)"""

# The labelled creative-credit table of the people with at least one labelled credit.
MODELING_BASE_SQL = f"""
WITH {TYPED_DUMPS_SQL.strip()},
{KNOWN_FOR_LABELS_CTE.strip()},
{LABELLED_CREDITS_CTE.strip()},
{MODELING_BASE_CTE.strip()}
SELECT * FROM modeling_base
"""
