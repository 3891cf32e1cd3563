"""The named jobs and reports, each a function of a Spark session and the folder of dumps.

``folder`` holds the four dumps (``name_basics``, ``title_basics``, ``title_ratings``,
``title_principals``) and, for the graph jobs that reuse saved vectors, ``person_vectors``;
see :class:`marquee.sources.dumps.DumpPaths` for the accepted layouts. Jobs that land
artefacts write them under :func:`marquee.session.artefact_dir` -- a stable folder per job and
input below the session's shared checkpoint folder -- overwriting what an earlier run wrote,
and return the artefact as read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import CAST_ROLES, CREATIVE_ROLES, TOP_K
from marquee.functions.scalars import billing_prominence as billing_prominence_of
from marquee.functions.scalars import leadness as leadness_of
from marquee.operators import analysis, graph, labels, model, ranking, titles
from marquee.operators.credits import cast_credits as cast_credit_rows
from marquee.operators.credits import creative_credits as creative_credit_rows
from marquee.operators.credits import min_billing, same_job_counts as job_counts
from marquee.plans import base as base_plan
from marquee.plans import candidates as candidate_plan
from marquee.plans import equation, evaluation
from marquee.plans import links
from marquee.plans import picks as picks_plan
from marquee.session import artefact_dir, materialize, temporary_tables
from marquee.sources.artefacts import checked_scan, input_version, latest_version, publish, publish_metrics, read_metrics
from marquee.sources.dumps import (
    DUMP_TABLES,
    NAME_BASICS,
    TITLE_BASICS,
    TITLE_PRINCIPALS,
    TITLE_RATINGS,
    DumpPaths,
    Dumps,
    read_dump,
    read_dumps,
)

PERSON_VECTORS = "person_vectors"


def _dumps(spark: SparkSession, folder: str) -> Dumps:
    return read_dumps(spark, folder)


def _vectors_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{PERSON_VECTORS}.parquet"


def _modeling_base(d: Dumps) -> DataFrame:
    return base_plan.modeling_base(d.names, d.titles, d.ratings, d.principals)


def _modeling_table(d: Dumps) -> DataFrame:
    return candidate_plan.modeling_table(d.names, d.titles, d.ratings, d.principals)


def heuristic_score(df: DataFrame, score: str = "pred") -> DataFrame:
    """``df`` with the fixed heuristic score: rating x ln(1 + votes) x leadness, rounded to 6 places."""
    value = (
        F.coalesce(F.col("averageRating"), F.lit(0.0))
        * F.log1p(F.coalesce(F.col("numVotes"), F.lit(0)).cast("double"))
        * F.col("leadness")
    )
    return df.withColumn(score, F.round(value, 6))


def _heuristic_candidates(d: Dumps) -> DataFrame:
    """Candidate pairs scored by the heuristic: one row per (person, title).

    Written once, since the rankings read it in several branches.
    """
    scored = heuristic_score(_modeling_table(d)).select("nconst", "tconst", "label", "pred")
    return materialize(scored, "scored_candidates")


# --- ingest -------------------------------------------------------------------------------


@temporary_tables()
def _ingest(spark: SparkSession, folder: str, table: str, job: str) -> DataFrame:
    paths = DumpPaths.in_folder(spark, folder)
    out = f"{artefact_dir(spark, job, folder)}/{table}.parquet"
    return publish(read_dump(spark, paths.path(table), table), out)


def ingest_title_basics(spark: SparkSession, folder: str) -> DataFrame:
    """Land the title dump as a typed title table."""
    return _ingest(spark, folder, TITLE_BASICS, "ingest_title_basics")


def ingest_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Land the ratings dump as a typed ratings table."""
    return _ingest(spark, folder, TITLE_RATINGS, "ingest_title_ratings")


def ingest_title_principals(spark: SparkSession, folder: str) -> DataFrame:
    """Land the credits dump as a typed credits table."""
    return _ingest(spark, folder, TITLE_PRINCIPALS, "ingest_title_principals")


def ingest_name_basics(spark: SparkSession, folder: str) -> DataFrame:
    """Land the people dump as a typed people table."""
    return _ingest(spark, folder, NAME_BASICS, "ingest_name_basics")


@temporary_tables()
def link_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ids in the dumps that lead nowhere, per link, and write them aside with their rows."""
    d = _dumps(spark, folder)
    entries, broken = links.broken_links(d.names, d.titles, d.ratings, d.principals)
    out = artefact_dir(spark, "link_check", folder)
    aside = publish(broken, f"{out}/broken_links.parquet")
    return publish(links.link_report(entries, aside), f"{out}/link_report.parquet")


# --- labels and credits -------------------------------------------------------------------


@temporary_tables()
def known_for_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ranked known-for label rows and return them."""
    d = _dumps(spark, folder)
    out = f"{artefact_dir(spark, 'known_for_labels', folder)}/known_for_labels.parquet"
    return publish(labels.ranked_labels(d.names), out)


def label_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Unranked person-title pairs from the published lists."""
    return labels.label_pairs(_dumps(spark, folder).names)


def preview_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty label rows in person and rank order."""
    return labels.preview_labels(labels.ranked_labels(_dumps(spark, folder).names), 20)


def creative_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Credits in the six creative roles, billing parsed, repeats kept."""
    return creative_credit_rows(_dumps(spark, folder).principals, CREATIVE_ROLES)


def cast_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Credits in the three cast roles, billing parsed, repeats kept."""
    return cast_credit_rows(_dumps(spark, folder).principals, CAST_ROLES)


def min_billing_all(spark: SparkSession, folder: str) -> DataFrame:
    """Best billing of each pair over every credit."""
    return min_billing(_dumps(spark, folder).principals, None)


def min_billing_creative(spark: SparkSession, folder: str) -> DataFrame:
    """Best billing of each pair over creative credits."""
    return min_billing(_dumps(spark, folder).principals, CREATIVE_ROLES)


def min_billing_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Best billing of each pair over cast credits."""
    return min_billing(_dumps(spark, folder).principals, CAST_ROLES)


def same_job_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Creative credit rows per title and category."""
    return job_counts(creative_credit_rows(_dumps(spark, folder).principals, CREATIVE_ROLES))


def title_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each title with its rating and votes; unrated titles kept."""
    d = _dumps(spark, folder)
    return titles.title_features(d.titles, d.ratings)


def labelled_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Every creative credit on a known title, labelled, before the cohort filter."""
    d = _dumps(spark, folder)
    return base_plan.labelled_credits(d.names, d.titles, d.ratings, d.principals)


def labelled_people(spark: SparkSession, folder: str) -> DataFrame:
    """People with at least one labelled creative credit, with their labelled credit rows."""
    d = _dumps(spark, folder)
    credits = creative_credit_rows(d.principals, CREATIVE_ROLES)
    groups = base_plan.credit_groups(credits)
    return base_plan.labelled_people(base_plan.labelled_pairs(groups, d.names, d.titles))


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cast pairs with best billing over all roles and title attributes."""
    d = _dumps(spark, folder)
    return candidate_plan.candidate_pairs(d.principals, d.titles, d.ratings)


# --- the two labelled tables --------------------------------------------------------------


@temporary_tables()
def modeling_base(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and return the labelled creative-credit table (and write the label rows)."""
    d = _dumps(spark, folder)
    out = artefact_dir(spark, "modeling_base", folder)
    publish(labels.ranked_labels(d.names), f"{out}/known_for_labels.parquet")
    return publish(_modeling_base(d), f"{out}/modeling_base.parquet")


@temporary_tables()
def modeling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and return the labelled candidate table."""
    d = _dumps(spark, folder)
    out = f"{artefact_dir(spark, 'modeling_table', folder)}/modeling_table.parquet"
    return publish(_modeling_table(d), out)


def checked_base_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the written labelled credit table, refusing it when a required column is missing.

    It is built only if no earlier run has written it. Columns beyond the required ones stay.
    """
    path = f"{artefact_dir(spark, 'modeling_base', folder)}/modeling_base.parquet"
    if latest_version(spark, path) is None:
        modeling_base(spark, folder)
    return checked_scan(spark, latest_version(spark, path))


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct people and distinct titles of the labelled credit table."""
    mb = _modeling_base(_dumps(spark, folder))
    return mb.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.countDistinct("nconst").cast("bigint").alias("n_people"),
        F.countDistinct("tconst").cast("bigint").alias("n_titles"),
    )


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label in the labelled credit table, sorted by label."""
    mb = _modeling_base(_dumps(spark, folder))
    return mb.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).orderBy("label")


# --- scalar features ----------------------------------------------------------------------


def title_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Age of each title relative to the fixed year."""
    return titles.title_recency(_dumps(spark, folder).titles)


def title_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Log votes and popularity of each title."""
    d = _dumps(spark, folder)
    return titles.title_popularity(titles.title_features(d.titles, d.ratings))


def title_type_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Movie and TV-series flags of each title."""
    return titles.title_type_flags(_dumps(spark, folder).titles)


def genre_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of listed genres of each title."""
    return titles.title_genre_counts(_dumps(spark, folder).titles)


def leadness(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse best creative billing of each pair."""
    pairs = min_billing(_dumps(spark, folder).principals, CREATIVE_ROLES)
    return pairs.select("nconst", "tconst", leadness_of("min_ordering").alias("leadness"))


def leadness_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse best billing of each cast pair, missing billing imputed past the largest."""
    d = _dumps(spark, folder)
    return candidate_plan.leadness_imputed(materialize(candidate_plan.cast_pair_billing(d.principals), "cast_pairs"))


def billing_prominence(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse same-category credit count for each labelled credit row."""
    mb = _modeling_base(_dumps(spark, folder))
    return mb.select(
        "nconst", "tconst", "category", billing_prominence_of("same_job_count_on_title").alias("billing_prominence")
    )


# --- graph and vectors --------------------------------------------------------------------


def credit_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted person-title edges of the cast graph."""
    return graph.credit_edges(_dumps(spark, folder).principals, CAST_ROLES)


def creative_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted person-title edges over the creative roles."""
    return graph.credit_edges(_dumps(spark, folder).principals, CREATIVE_ROLES)


def base_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges from the distinct pairs of the labelled credit table."""
    return graph.base_edges(_modeling_base(_dumps(spark, folder)))


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices of the cast graph, tagged person or title."""
    return graph.graph_vertices(credit_edges(spark, folder))


def graph_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """The cast graph as arcs in both directions."""
    return graph.graph_adjacency(credit_edges(spark, folder))


def cast_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted cast of each title."""
    return graph.cast_lists(credit_edges(spark, folder))


def _training_folder(spark: SparkSession, folder: str, job: str) -> str:
    """Where ``job`` keeps its steps for the present credits; other credits get another folder."""
    credits = DumpPaths.in_folder(spark, folder).title_principals
    return f"{artefact_dir(spark, job, folder)}/training/{input_version(spark, credits)}"


def _written_modeling_base(d: Dumps, columns: Sequence[str] = ("*",)) -> DataFrame:
    """The labelled credit table or some of its columns, written once to the shared checkpoint folder.

    The feature jobs read it twice (for the co-star pairs and for the rows themselves);
    reading it back avoids building the whole table a second time.
    """
    return materialize(_modeling_base(d).select(*columns), "modeling_base")


# --- model and ranking --------------------------------------------------------------------


def training_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows of people with at least one known-for candidate."""
    return ranking.training_cohort(_modeling_table(_dumps(spark, folder)))


def model_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The unscaled seven-feature vector of every training-cohort candidate."""
    return model.feature_array(ranking.training_cohort(_modeling_table(_dumps(spark, folder))))


def feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Population standard deviation and divisor of each model feature over the cohort."""
    return model.feature_scaling(ranking.training_cohort(_modeling_table(_dumps(spark, folder))))


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Class-balanced weight of each label over the cohort."""
    return model.balanced_weights(ranking.training_cohort(_modeling_table(_dumps(spark, folder))))


def _ranker_path(spark: SparkSession, folder: str) -> str:
    """Where the ranker for the present dumps is saved; changed dumps get another place."""
    paths = DumpPaths.in_folder(spark, folder)
    return f"{artefact_dir(spark, 'ranker', folder)}/{input_version(spark, *map(paths.path, DUMP_TABLES))}"


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold check of the ranking model on people it was not fitted on."""
    return evaluation.holdout_evaluation(_modeling_table(_dumps(spark, folder)))


@temporary_tables()
def known_for_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return everyone's four likeliest known-for titles."""
    d = _dumps(spark, folder)
    picks, _ = picks_plan.known_for_picks(picks_plan.credited_pairs(d.names, d.titles, d.ratings, d.principals), d.names)
    return publish(picks, f"{artefact_dir(spark, 'known_for_picks', folder)}/known_for_picks.parquet")


@temporary_tables()
def known_for_equation(spark: SparkSession, folder: str) -> DataFrame:
    """The feature weights that best explain the published lists and their order; writes the score's metrics."""
    d = _dumps(spark, folder)
    weights, scored = equation.known_for_equation(_modeling_table(d), d.names)
    out = f"{artefact_dir(spark, 'known_for_equation', folder)}/equation_metrics.json"
    publish_metrics(ranking.ranking_report(scored, TOP_K, "pred", pairs_unique=True), out)
    return weights


# --- heuristic ranking and reports ----------------------------------------------------------


def heuristic_top4(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled person's four best-known titles by the heuristic score over creative credits."""
    mb = _modeling_base(_dumps(spark, folder))
    scored = heuristic_score(mb.withColumn("leadness", leadness_of("min_ordering")), "score")
    per_pair = ranking.per_title(scored, "score")
    return ranking.top_k(per_pair, TOP_K, "score").select(
        "nconst", "tconst", F.col("rank").cast("int").alias("rank"), "score", "label"
    )


def top_k_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each cohort person's four highest-scored candidates under the heuristic score."""
    scored = _heuristic_candidates(_dumps(spark, folder))
    top = ranking.top_k(scored, TOP_K, "pred").join(ranking.cohort_people(scored), "nconst", "left_semi")
    return top.select("nconst", "tconst", F.col("rank").cast("int").alias("rank"), "pred", "label")


def truth_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's known-for titles among their candidates."""
    return ranking.truth_sets(_modeling_table(_dumps(spark, folder)))


def hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: known-for titles among the top four, union size and top size."""
    return ranking.hit_counts(_heuristic_candidates(_dumps(spark, folder)), TOP_K, "pred")


def accuracy_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Mean share of each person's top four that are known-for titles."""
    return ranking.accuracy_at_k(_heuristic_candidates(_dumps(spark, folder)), TOP_K, "pred")


def jaccard_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Mean Jaccard overlap of each person's top four with their known-for candidates."""
    return ranking.jaccard_at_k(_heuristic_candidates(_dumps(spark, folder)), TOP_K, "pred")


@temporary_tables()
def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics record of the heuristic-scored candidates; written as JSON and returned."""
    report = ranking.ranking_report(_heuristic_candidates(_dumps(spark, folder)), TOP_K, "pred", pairs_unique=True)
    out = f"{artefact_dir(spark, 'ranking_report', folder)}/ranking_metrics.json"
    return publish_metrics(report, out)


def feature_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin histograms of votes, rating and age over the candidate table."""
    return analysis.feature_distributions(_modeling_table(_dumps(spark, folder)))


def labels_by_title_type(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative candidates per title type."""
    return analysis.labels_by_title_type(_modeling_table(_dumps(spark, folder)))


def case_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Published list beside the heuristic top four for every labelled person."""
    d = _dumps(spark, folder)
    return analysis.case_studies(_heuristic_candidates(d), labels.ranked_labels(d.names), None, TOP_K, "pred")


def accuracy_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean top-four accuracy by decile of candidate titles per person."""
    return analysis.accuracy_by_decile(_heuristic_candidates(_dumps(spark, folder)), TOP_K, 10, "pred")



def known_for_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per person with a published list: listed titles, how many are cast candidates, and the share."""
    d = _dumps(spark, folder)
    return analysis.known_for_coverage(labels.ranked_labels(d.names), candidate_plan.cast_pair_billing(d.principals))
