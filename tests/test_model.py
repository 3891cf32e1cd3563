"""The ranking model reaches the optimum of its stated objective, and refuses bad inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.config import MODEL_FEATURES
from marquee.operators.model import balanced_weights, feature_scaling, fit_ranker


def _newton(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Minimise ½‖β‖² + C Σ wᵢ log-loss with balanced weights and a free intercept."""
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    a = np.hstack([x / sd, np.ones((len(y), 1))])
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    beta = np.zeros(a.shape[1])
    k = a.shape[1] - 1
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ beta))
        g = c * (a.T @ (w * (p - y)))
        g[:k] += beta[:k]
        h = c * ((a * (w * p * (1 - p))[:, None]).T @ a)
        h[np.arange(k), np.arange(k)] += 1.0
        step = np.linalg.solve(h, g)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def _cohort(spark, rows: int = 400, seed: int = 7):
    # Made-up candidates with a learnable signal and one constant feature.
    rng = np.random.default_rng(seed)
    people = [f"nm{i % 40}" for i in range(rows)]
    rating = rng.uniform(1, 10, rows)
    votes = rng.integers(0, 5000, rows)
    age = rng.integers(-5, 80, rows).astype(float)
    lead = 1.0 / rng.integers(1, 10, rows)
    movie = rng.integers(0, 2, rows)
    genres = np.full(rows, 2)
    logit = -2 + 0.0006 * votes + 2.0 * lead + 0.3 * movie
    label = (rng.uniform(size=rows) < 1 / (1 + np.exp(-logit))).astype(int)
    data = [
        (people[i], f"tt{i}", float(rating[i]), int(votes[i]), float(age[i]), float(lead[i]), int(movie[i]), 0, int(genres[i]), int(label[i]))
        for i in range(rows)
    ]
    schema = (
        "nconst string, tconst string, averageRating double, numVotes bigint, years_since_release double, "
        "leadness double, is_movie int, is_tvseries int, genre_count int, label int"
    )
    return spark.createDataFrame(data, schema)


def test_fit_matches_newton_solution(spark):
    cohort = _cohort(spark)
    fit = fit_ranker(cohort)
    pdf = cohort.toPandas()
    expected = _newton(pdf[list(MODEL_FEATURES)].to_numpy(float), pdf["label"].to_numpy(float))
    got = np.r_[fit.weights, fit.intercept]
    assert np.abs(got - expected).max() < 1e-6


def test_constant_feature_is_left_unscaled(spark):
    scaling = {r["feature"]: r for r in feature_scaling(_cohort(spark)).collect()}
    assert scaling["genre_count"]["stddev_pop"] == 0.0
    assert scaling["genre_count"]["divisor"] == 1.0
    assert scaling["is_tvseries"]["divisor"] == 1.0


def test_balanced_weights_sum_to_rows(spark):
    cohort = _cohort(spark)
    weights = balanced_weights(cohort).collect()
    assert sum(r["rows"] * r["weight"] for r in weights) == pytest.approx(cohort.count())


def test_single_class_is_an_error(spark):
    cohort = _cohort(spark).withColumn("label", F.lit(1))
    with pytest.raises(ValueError, match="both classes"):
        fit_ranker(cohort)


def test_leaky_features_are_refused(spark):
    with pytest.raises(ValueError, match="give away the label"):
        fit_ranker(_cohort(spark), features=["averageRating", "label"])
    with pytest.raises(ValueError, match="give away the label"):
        fit_ranker(_cohort(spark), features=["rank_in_known_for"])
