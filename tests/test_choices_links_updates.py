"""The equation behind the lists' order, broken links and updated picks. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.config import MODEL_FEATURES
from marquee.operators import choices
from marquee.plans import equation, links, picks
from marquee.session import materialize
from test_model import _cohort


def _gradient(people: list[tuple[np.ndarray, list[int]]], beta: np.ndarray) -> np.ndarray:
    """The slope of ½‖β‖² − Σ ln(chance), choice by choice."""
    slope = beta.copy()
    for x, order in people:
        left = list(range(len(x)))
        for chosen in order:
            e = np.exp(x[left] @ beta - max(x[left] @ beta))
            slope += e @ x[left] / e.sum() - x[chosen]
            left.remove(chosen)
    return slope


def test_equation_is_the_optimum_of_successive_choices(spark):
    cohort = _cohort(spark)
    rows = cohort.toPandas()
    rng, lists, people = np.random.default_rng(3), [], []
    features = rows[list(MODEL_FEATURES)].to_numpy(float)
    scaled = features / np.where(features.std(axis=0) == 0, 1, features.std(axis=0))
    for person, own in rows.groupby("nconst"):
        order = [int(i) for i in rng.permutation(np.flatnonzero(own["label"]))]
        titles = [own["tconst"].iloc[i] for i in order]
        # Titles that aren't candidates are skipped, and of a repeated one the first place counts.
        lists.append((person, ",".join(["other", *titles, *titles[:1]])))
        people.append((scaled[rows["nconst"] == person], order))
    assert all(order for _, order in people)
    names = spark.createDataFrame(lists, "nconst string, knownForTitles string")
    weights, scored = equation.known_for_equation(cohort, names)
    got = {r["feature"]: r for r in weights.collect()}
    beta = np.array([got[f]["coefficient"] for f in MODEL_FEATURES])
    assert np.abs(beta).max() > 0.1 and np.abs(_gradient(people, beta)).max() < 1e-6
    assert got["leadness"]["raw_coefficient"] == pytest.approx(beta[3] / features[:, 3].std())
    assert got["genre_count"]["raw_coefficient"] == got["genre_count"]["coefficient"]
    score = {r["tconst"]: r["pred"] for r in scored.collect()}
    assert [score[t] for t in rows["tconst"]] == pytest.approx(list(scaled @ beta))


def test_equation_without_a_choice_has_no_weights(spark):
    names = spark.createDataFrame([], "nconst string, knownForTitles string")
    for rows in (_cohort(spark).where("false"), _cohort(spark)):
        assert {r["coefficient"] for r in equation.known_for_equation(rows, names)[0].collect()} == {0.0}


def test_all_choices_are_read_seldom(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = []
    for person in range(4000):
        x = rng.normal(size=(4, 2))
        chosen = int(np.argmax(x @ [2.0, -1.0] + rng.gumbel(size=4)))
        rows += [(f"nm{person}", f"tt{i}", v.tolist(), 0 if i == chosen else None) for i, v in enumerate(x)]
    read, loss = [], choices._loss
    monkeypatch.setattr(choices, "_loss", lambda table, beta: read.append(table.inputFiles()[0]) or loss(table, beta))
    table = spark.createDataFrame(rows, "nconst string, tconst string, features array<double>, place bigint")
    weights = choices.fit_choices(table, 2)
    assert weights == pytest.approx([2.0, -1.0], abs=0.2)
    whole = [file for file in read if "/open_differences/" in file]
    read.clear()
    choices._optimum(materialize(choices.open_differences(table, 2), "from_zero"), np.zeros(2))
    assert 0 < len(whole) < len(read)


def test_broken_links_are_set_aside_with_their_rows(spark):
    names = spark.createDataFrame([("nm1", "A", "tt1,tt2,"), ("nm2", "B", None), ("nm3", "C", "tt1")], "nconst string, primaryName string, knownForTitles string")
    titles = spark.createDataFrame([("tt1",), ("TT3",)], "tconst string")
    ratings = spark.createDataFrame([("tt1",), ("tt3",)], "tconst string")
    credits = spark.createDataFrame([("tt1", "nm1"), ("tt2", "nm1"), ("tt2", "nm1"), ("tt1", "nm1 "), ("tt1", None)], "tconst string, nconst string")
    entries, broken = links.broken_links(names, titles, ratings, credits)
    assert sorted(map(tuple, links.link_report(entries, broken).collect())) == [
        ("name_basics.knownForTitles", "title_basics.tconst", 4, 2, 2),
        ("name_basics.knownForTitles", "title_principals.tconst", 4, 2, 2),
        ("title_principals.nconst", "name_basics.nconst", 4, 1, 1),
        ("title_principals.tconst", "title_basics.tconst", 5, 2, 1),
        ("title_ratings.tconst", "title_basics.tconst", 2, 1, 1),
    ]
    by_people = broken.where("source = 'title_principals.nconst'").collect()
    assert [(r["value"], r["nconst"], r["tconst"]) for r in by_people] == [("nm1 ", "nm1 ", "tt1")]
    unlisted = broken.where("target = 'title_principals.tconst'").collect()
    assert {(r["value"], r["nconst"]) for r in unlisted} == {("", "nm1"), ("tt1", "nm3")}
    nothing = links.link_report(*links.broken_links(*[t.where("false") for t in (names, titles, ratings, credits)]))
    assert sorted(tuple(r)[2:] for r in nothing.collect()) == [(0, 0, 0)] * 5
