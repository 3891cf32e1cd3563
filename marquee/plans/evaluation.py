"""How well the ranking model does on people it was not fitted on.

People are dealt to folds by a checksum of their id. Scaling and class weights of every training
set come from one aggregation per fold and label, merged on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.config import MODEL_FEATURES, TOP_K
from marquee.functions.scalars import genre_count, title_type_flag
from marquee.operators.model import check_features, fit_ranker, group_statistics, merged_statistics
from marquee.operators.ranking import fold_of, report_by_fold, training_cohort
from marquee.operators.vectors import COSTAR_FEATURES
from marquee.plans.features import NUMERIC_FEATURES, collect_levels, tabular_features, with_costar_features
from marquee.session import materialize

FOLDS = 5
#: The baseline's seven features, under their names in the labelled credit and feature tables.
BASELINE_FEATURES = ("averageRating", "numVotes", "recency", "leadness", "is_movie", "is_tvseries", "genre_count")


def holdout_evaluation(
    candidates: DataFrame, folds: int = FOLDS, features: Sequence[str] = MODEL_FEATURES, k: int = TOP_K
) -> DataFrame:
    """Per fold: the ranking metrics of its people under a model fitted on all other folds.

    Raises ``ValueError`` when the people outside a fold have a single class or there are none.
    """
    fold = fold_of(folds)
    cohort = materialize(training_cohort(candidates).select("nconst", "tconst", "label", *features), "holdout_cohort")
    groups = group_statistics(cohort, features, fold)
    if not groups:
        fit_ranker(cohort, features)
    scored = []
    for held in sorted(groups):
        statistics = merged_statistics(g for other, g in groups.items() if other != held)
        fit = fit_ranker(cohort.where(fold != held), features, statistics=statistics)
        scored.append(fit.score(cohort.where(fold == held)).select("nconst", "tconst", "label", "pred"))
    return report_by_fold(reduce(DataFrame.unionByName, scored), folds, k, pairs_unique=True)


def feature_sets(base: DataFrame, costar: DataFrame | None = None) -> tuple[DataFrame, dict[str, list[str]]]:
    """Every labelled credit row with all features, and the columns of each set to compare.

    ``costar`` holds the co-star features of each pair, unless ``base`` has them already. The levels behind the indicator columns
    are the exact values of the whole table; one that only held-out rows have is constant in
    training, gets no weight and so does no harm.
    """
    counted = base.withColumns(
        {"is_movie": title_type_flag("titleType", "movie"), "is_tvseries": title_type_flag("titleType", "tvSeries"), "genre_count": genre_count("genres")}
    )
    levels = collect_levels(base)
    rows = with_costar_features(counted, costar, lambda rows: tabular_features(rows, levels))
    tabular = [*NUMERIC_FEATURES, *[c for c in rows.columns if c.startswith(("type_", "job_", "genre_")) and c != "genre_count"]]
    sets = {"baseline": list(BASELINE_FEATURES), "tabular": tabular, "graph": [*tabular, *COSTAR_FEATURES]}
    return rows, sets


def compare_feature_sets(rows: DataFrame, sets: dict[str, list[str]], folds: int = FOLDS, k: int = TOP_K) -> DataFrame:
    """Per feature set: the ranking metrics of the people of fold 0 under a model fitted on all others.

    Columns that give away the label are refused. All sets share one split and its statistics.
    """
    features = check_features(list(dict.fromkeys(f for columns in sets.values() for f in check_features(columns))))
    rows = materialize(rows.select("nconst", "tconst", "label", *features), "feature_sets")
    held = fold_of(folds) == 0
    statistics = merged_statistics(group_statistics(rows.where(~held), features, F.lit(0)).values())
    reports = []
    for name, columns in sets.items():
        own = type(statistics)(statistics.class_rows, [statistics.deviations[features.index(f)] for f in columns] if statistics.class_rows else [])
        scored = fit_ranker(rows.where(~held), columns, statistics=own).score(rows.where(held))
        reports.append(report_by_fold(scored, folds, k).withColumn("fold", F.lit(name)).withColumnRenamed("fold", "feature_set"))
    return reduce(DataFrame.unionByName, reports)
