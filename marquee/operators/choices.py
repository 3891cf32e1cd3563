"""The weights that best explain which of their own titles people choose, and in which order.

Each choice is made among the titles still open: its chance is ``exp(score)`` over the sum of
``exp(score)`` of all open titles, where a score is a weighted sum of scaled features. The weights
minimise ``½‖β‖² − Σ ln(chance)``, which has one optimum.

With ``d`` an open title's features less those of the chosen one, ``−ln(chance)`` is
``ln(1 + Σ exp(β·d))``. So the rows to keep are these differences, and each step of Newton's method
is one aggregation of them; partial sums spread a person with very many titles over all tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.skew import salted_join
from marquee.session import materialize

STEPS = 100
TOLERANCE = 1e-10
START_SHARE = 16


def open_differences(rows: DataFrame, size: int) -> DataFrame:
    """Per choice and open title, ``nconst, choice`` and the differences ``d0 ..`` of ``size`` features.

    ``rows`` hold ``nconst, tconst, features`` (scaled) and ``place``: the order of choice, null for
    titles never chosen. A person's choices are few, since they come from one published list.
    """
    chosen = rows.where("place IS NOT NULL").groupBy("nconst")
    choices = chosen.agg(F.array_sort(F.collect_list(F.struct("place", "tconst", "features"))).alias("choices"))
    held = salted_join(rows, choices, "nconst", spread=["tconst"])
    each = held.select("nconst", "tconst", "place", "features", F.explode("choices").alias("chosen"))
    still_open = F.col("place").isNull() | (F.struct("place", "tconst") > F.struct("chosen.place", "chosen.tconst"))
    return each.where(still_open).select(
        "nconst",
        F.col("chosen.tconst").alias("choice"),
        *[(F.col("features")[i] - F.col("chosen.features")[i]).alias(f"d{i}") for i in range(size)],
    )


def _loss(differences: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The loss at ``beta`` with its gradient and second derivatives."""
    n = len(beta)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    d = [F.col(f"d{i}") for i in range(n)]
    weighed = differences.withColumn("e", F.exp(sum((F.lit(float(b)) * x for b, x in zip(beta, d)), F.lit(0.0))))
    sums = weighed.groupBy("nconst", "choice").agg(
        (1.0 + F.sum("e")).alias("z"),
        *[F.sum(F.col("e") * d[i]).alias(f"s{i}") for i in range(n)],
        *[F.sum(F.col("e") * d[i] * d[j]).alias(f"s{i}_{j}") for i, j in pairs],
    )
    mean = [F.col(f"s{i}") / F.col("z") for i in range(n)]
    total = sums.agg(
        F.sum(F.log("z")), *[F.sum(m) for m in mean], *[F.sum(F.col(f"s{i}_{j}") / F.col("z") - mean[i] * mean[j]) for i, j in pairs]
    ).first()
    value, *rest = [x or 0.0 for x in total]
    second = np.eye(n)
    for (i, j), x in zip(pairs, rest[n:]):
        second[i, j] = second[j, i] = x + (i == j)
    return value + beta @ beta / 2, np.array(rest[:n]) + beta, second


def fit_choices(rows: DataFrame, size: int) -> np.ndarray:
    """The optimal weight of each feature; ``rows`` are those of :func:`open_differences`.

    Without a choice among several titles all weights are 0. The search starts from the optimum of
    one person in :data:`START_SHARE`, near which the choices of all people need few steps.
    """
    differences = materialize(open_differences(rows, size), "open_differences")
    few = differences.where(F.crc32(F.col("nconst").cast("binary")) % START_SHARE == 0)
    return _optimum(differences, _optimum(materialize(few, "first_differences"), np.zeros(size)))


def _optimum(differences: DataFrame, beta: np.ndarray) -> np.ndarray:
    """The weights that minimise the loss over all ``differences``, by Newton's method from ``beta``."""
    value, gradient, second = _loss(differences, beta)
    for _ in range(STEPS):
        step = np.linalg.solve(second, gradient)
        if np.abs(step).max() < TOLERANCE:
            return beta - step
        while True:
            new = _loss(differences, beta - step)
            # Halve steps that overshoot; sums differ in their last digits from run to run.
            if new[0] <= value + 1e-10 * abs(value):
                break
            step = step / 2
        beta, (value, gradient, second) = beta - step, new
    raise ArithmeticError(f"no optimum found in {STEPS} steps")
