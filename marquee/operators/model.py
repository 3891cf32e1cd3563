"""The class-balanced logistic ranking model, on MLlib.

The objective is ``½‖β‖² + C · Σ wᵢ · log-loss(xᵢ)`` over features divided by their
population standard deviation, with weights ``wᵢ = N / (2 · rows of yᵢ's class)`` and an
unpenalised intercept. MLlib minimises ``(1 / Σ wᵢ) · Σ wᵢ · loss + (λ / 2)‖β‖²``; the balanced
weights sum to N, so λ = 1 / (C · N) gives the same optimum.

The driver only ever sees small values: seven deviations, two class counts and the fitted
coefficients. Training itself is MLlib's distributed L-BFGS, one aggregation per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.config import LEAKY_COLUMNS, MODEL_FEATURES, RANKER_C, RANKER_MAX_ITER, RANKER_TOL


def check_features(features: Sequence[str]) -> list[str]:
    """The feature list, refusing any column that carries the answer."""
    leaky = [f for f in features if f in LEAKY_COLUMNS]
    if leaky:
        raise ValueError(f"columns that give away the label cannot be features: {', '.join(leaky)}")
    if not features:
        raise ValueError("at least one feature is needed")
    return list(features)


def feature_array(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Each row's features as an array of doubles in the given order, before scaling."""
    features = check_features(features)
    return df.select(
        "nconst",
        "tconst",
        "label",
        F.array(*[F.col(f).cast("double") for f in features]).alias("features"),
    )


def feature_scaling(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per feature: population standard deviation over ``df`` and the divisor (1.0 when it is 0).

    One aggregation over the rows; no rows come out when ``df`` is empty.
    """
    features = check_features(features)
    aggs = [F.stddev_pop(F.col(f).cast("double")).alias(f) for f in features]
    stats = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs).where(F.col("__rows") > 0)
    stacked = F.stack(
        F.lit(len(features)),
        *[x for f in features for x in (F.lit(f), F.col(f))],
    ).alias("feature", "stddev_pop")
    return stats.select(stacked).select(
        "feature",
        "stddev_pop",
        F.when(F.col("stddev_pop") == 0.0, F.lit(1.0)).otherwise(F.col("stddev_pop")).alias("divisor"),
    )


def balanced_weights(df: DataFrame) -> DataFrame:
    """Per label value present: rows with it and the class-balanced weight N / (2 · rows)."""
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        F.col("label").cast("int").alias("label"),
        F.col("rows").cast("bigint").alias("rows"),
        (total.cast("double") / (F.lit(2.0) * F.col("rows"))).alias("weight"),
    )


@dataclass(frozen=True)
class RankerFit:
    """A fitted ranking model: one weight and one divisor per feature, and the intercept."""

    features: list[str]
    divisors: list[float]
    weights: list[float]
    intercept: float

    def score(self, df: DataFrame, pred: str = "pred", log_odds: str | None = None) -> DataFrame:
        """``df`` with ``pred``, the fitted probability of label 1, and on request its log-odds.

        A weighted sum of columns, so it runs inside generated code and needs no model object.
        """
        terms = [F.lit(w) * (F.col(f).cast("double") / F.lit(d)) for f, d, w in zip(self.features, self.divisors, self.weights)]
        margin = sum(terms, F.lit(self.intercept))
        scored = df.withColumn(pred, 1.0 / (1.0 + F.exp(-margin)))
        return scored.withColumn(log_odds, margin) if log_odds else scored

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row per feature plus ``intercept``: the coefficient on the scaled feature."""
        return self.table(spark).select("feature", "coefficient")

    def table(self, spark: SparkSession) -> DataFrame:
        """The model as a table, for saving: ``feature, coefficient, divisor``, the intercept last."""
        rows = [*zip(self.features, self.weights, self.divisors), ("intercept", self.intercept, 1.0)]
        return spark.createDataFrame(rows, "feature string, coefficient double, divisor double").coalesce(1)

    @classmethod
    def from_table(cls, saved: DataFrame) -> RankerFit:
        """The model that :meth:`table` gave."""
        *rows, last = saved.collect()
        return cls([r["feature"] for r in rows], [r["divisor"] for r in rows], [r["coefficient"] for r in rows], last["coefficient"])


def _scaled_vectors(df: DataFrame, features: Sequence[str], divisors: Sequence[float]) -> DataFrame:
    """``df`` with ``__features``, the scaled feature vector; it is sparse where most features are 0."""
    names = [f"__scaled_{i}" for i in range(len(features))]
    scaled = df.select("*", *[(F.col(f).cast("double") / F.lit(d)).alias(n) for f, d, n in zip(features, divisors, names)])
    return VectorAssembler(inputCols=names, outputCol="__features", handleInvalid="error").transform(scaled).drop(*names)


@dataclass(frozen=True)
class CohortStatistics:
    """Rows per label, and population deviations of the features, of a set of candidates."""

    class_rows: dict[int, int]
    deviations: list[float]


def group_statistics(df: DataFrame, features: Sequence[str], group: Column) -> dict[int | None, dict]:
    """Rows, means and squared deviations of the features per ``group`` and label, from one aggregation.

    ``group`` must have few values. Pass the result to :func:`merged_statistics`.
    """
    values = [F.col(f).cast("double") for f in features]
    rows = df.groupBy(group.alias("g"), "label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*map(F.avg, values)).alias("mean"), F.array(*map(F.var_pop, values)).alias("var")
    )
    found: dict = {}
    for r in rows.collect():
        found.setdefault(r["g"], {})[r["label"]] = (r["n"], r["mean"], r["var"])
    return found


def merged_statistics(groups: Iterable[dict]) -> CohortStatistics:
    """The statistics of several groups taken together."""
    parts = [(label, *x) for g in groups for label, x in g.items()]
    rows: dict[int, int] = {}
    for label, n, _, _ in parts:
        rows[int(label)] = rows.get(int(label), 0) + n
    total = sum(rows.values())
    deviations = []
    for k in range(len(parts[0][2]) if parts else 0):
        mean = sum(n * m[k] for _, n, m, _ in parts) / total
        deviations.append(math.sqrt(sum(n * (v[k] + (m[k] - mean) ** 2) for _, n, m, v in parts) / total))
    return CohortStatistics(rows, deviations)


def fit_ranker(
    cohort: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    c: float = RANKER_C,
    max_iter: int = RANKER_MAX_ITER,
    tol: float = RANKER_TOL,
    statistics: CohortStatistics | None = None,
) -> RankerFit:
    """Fit the class-balanced logistic ranking model on the cohort rows.

    ``statistics`` of these rows are taken as given, if they are. Raises ``ValueError`` when the
    cohort is empty or holds a single class.
    """
    features = check_features(features)
    if statistics is None:
        scaling = {row["feature"]: float(row["stddev_pop"]) for row in feature_scaling(cohort, features).collect()}
        class_rows = {int(row["label"]): int(row["rows"]) for row in balanced_weights(cohort).collect()}
        statistics = CohortStatistics(class_rows, [scaling[f] for f in features] if scaling else [])
    class_rows, divisors = statistics.class_rows, [d or 1.0 for d in statistics.deviations]
    if len(class_rows) < 2:
        raise ValueError(f"the training cohort must hold both classes, found {sorted(class_rows)}")
    n = sum(class_rows.values())
    weight_of = F.when(F.col("label") == 1, F.lit(n / (2.0 * class_rows[1]))).otherwise(
        F.lit(n / (2.0 * class_rows[0]))
    )
    weighted = cohort.withColumn("__weight", weight_of).withColumn("__label", F.col("label").cast("double"))
    train = _scaled_vectors(weighted, features, divisors).select("__features", "__label", "__weight")
    estimator = LogisticRegression(
        featuresCol="__features",
        labelCol="__label",
        weightCol="__weight",
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    model = estimator.fit(train)
    return RankerFit(features, divisors, [float(v) for v in model.coefficients.toArray()], float(model.intercept))


def coefficient_ranks(coefficients: DataFrame) -> DataFrame:
    """Feature coefficients without the intercept, ranked by absolute size (ties by name)."""
    features = coefficients.where(F.col("feature") != "intercept")
    order = Window.orderBy(F.abs(F.col("coefficient")).desc(), F.col("feature").asc())
    return features.select(
        "feature", "coefficient", F.row_number().over(order).cast("int").alias("importance_rank")
    )
