"""The approximated known-for equation, fitted on the order of the published lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.config import MODEL_FEATURES
from marquee.operators.choices import fit_choices
from marquee.operators.labels import best_label_ranks, ranked_labels
from marquee.operators.model import RankerFit, feature_scaling
from marquee.operators.ranking import training_cohort
from marquee.session import materialize


def known_for_equation(
    candidates: DataFrame, names: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> tuple[DataFrame, DataFrame]:
    """One row per feature with its weight, scaled and raw, and the cohort scored by the equation.

    People's listed candidates are successive choices, best first, each from all candidates not chosen
    before. Listed titles that aren't candidates are skipped. ``pred`` is the score, not a chance.
    """
    cohort = materialize(training_cohort(candidates).select("nconst", "tconst", "label", *features), "equation_cohort")
    deviations = {r["feature"]: r["divisor"] for r in feature_scaling(cohort, features).collect()}
    divisors = [deviations.get(f, 1.0) for f in features]
    scaled = F.array(*[F.col(f).cast("double") / F.lit(d) for f, d in zip(features, divisors)])
    places = best_label_ranks(ranked_labels(names)).withColumnRenamed("rank_in_known_for", "place")
    rows = cohort.select("nconst", "tconst", scaled.alias("features")).join(places, ["nconst", "tconst"], "left")
    weights = [float(w) for w in fit_choices(materialize(rows, "choices"), len(features))]
    equation = cohort.sparkSession.createDataFrame(
        [(f, w, w / d) for f, w, d in zip(features, weights, divisors)], "feature string, coefficient double, raw_coefficient double"
    )
    return equation, RankerFit(list(features), divisors, weights, 0.0).score(cohort, "chance", log_odds="pred").drop("chance")
