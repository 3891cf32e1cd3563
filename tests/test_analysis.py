"""Analyses checked against brute-force versions on small made-up inputs."""

from __future__ import annotations

import random

import pytest

from marquee.operators.analysis import accuracy_by_decile, feature_distributions, global_positions


def test_global_positions_match_a_sorted_enumeration(spark):
    rng = random.Random(4)
    rows = [(f"n{i:04d}", rng.randint(1, 6)) for i in range(257)]
    df = spark.createDataFrame(rows, "nconst string, size bigint")
    got = {r["nconst"]: r["position"] for r in global_positions(df, ["size", "nconst"], partitions=5).collect()}
    expected = {n: i for i, (n, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def _ntile(count: int, tiles: int) -> list[int]:
    per, extra = divmod(count, tiles)
    out = []
    for tile in range(1, tiles + 1):
        out += [tile] * (per + (1 if tile <= extra else 0))
    return out


@pytest.mark.parametrize("people", [3, 10, 23])
def test_accuracy_by_decile_matches_ntile(spark, people):
    # Made-up scored candidates: person i has i % 5 + 1 titles, the first one known-for.
    rows = []
    for i in range(people):
        for j in range(i % 5 + 1):
            rows.append((f"p{i:03d}", f"t{j}", 1 if j == 0 else 0, float(j)))
    scored = spark.createDataFrame(rows, "nconst string, tconst string, label int, pred double")
    got = {r["decile"]: r for r in accuracy_by_decile(scored).collect()}
    sizes = sorted(((i % 5 + 1, f"p{i:03d}") for i in range(people)))
    tiles = _ntile(len(sizes), 10)
    for tile in set(tiles):
        members = [s for s, t in zip(sizes, tiles) if t == tile]
        row = got[tile]
        assert row["people"] == len(members)
        assert row["min_size"] == min(s for s, _ in members)
        assert row["max_size"] == max(s for s, _ in members)
        # The known-for title has the lowest score, so it is a hit only with four or fewer titles.
        expect = sum(1 for s, _ in members if s <= 4) / 4 / len(members)
        assert row["accuracy"] == pytest.approx(expect)
    assert set(got) == set(tiles)


def test_histogram_bins_cover_every_row(spark):
    table = spark.createDataFrame(
        [(float(v), 5.0, float(v % 7)) for v in range(101)],
        "numVotes double, averageRating double, years_since_release double",
    )
    rows = feature_distributions(table).collect()
    by_feature = {}
    for r in rows:
        by_feature.setdefault(r["feature"], []).append(r)
    assert all(len(v) == 10 for v in by_feature.values())
    votes = sorted(by_feature["numVotes"], key=lambda r: r["bin"])
    assert sum(r["rows"] for r in votes) == 101
    assert votes[-1]["rows"] == 11 and votes[0]["rows"] == 10
    constant = sorted(by_feature["averageRating"], key=lambda r: r["bin"])
    assert constant[0]["rows"] == 101 and all(r["rows"] == 0 for r in constant[1:])


def _scores_by_type_brute(rows, k):
    by_person = {}
    for n, t, kind, label, pred in rows:
        by_person.setdefault(n, []).append((n, t, kind, label, pred))
    picked = []
    for items in by_person.values():
        items.sort(key=lambda r: (-r[4], r[1]))
        picked += items[:k]
    out = {}
    for kind in {r[2] for r in rows}:
        mine = [r for r in rows if r[2] == kind]
        known = [r[4] for r in mine if r[3] == 1]
        other = [r[4] for r in mine if r[3] != 1]
        top = [r for r in picked if r[2] == kind]
        hits = sum(1 for r in top if r[3] == 1)
        out[kind] = (
            len(mine),
            len(known),
            sum(r[4] for r in mine) / len(mine),
            sum(known) / len(known) if known else None,
            sum(other) / len(other) if other else None,
            len(top),
            hits,
            hits / len(top) if top else None,
        )
    return out


def test_scores_by_title_type_matches_brute_force(spark):
    from marquee.operators.analysis import scores_by_title_type

    # Made-up scored candidates: tied scores, a NULL title type and a type that is never picked.
    rng = random.Random(7)
    kinds = ["movie", "tvSeries", None, "short"]
    rows = []
    for p in range(30):
        for t in range(rng.randint(1, 9)):
            kind = "short" if t == 8 else kinds[rng.randrange(3)]
            pred = 0.0 if kind == "short" else round(rng.choice([0.1, 0.5, rng.random()]), 3)
            rows.append((f"nm{p}", f"tt{t}", kind, rng.randint(0, 1), pred))
    df = spark.createDataFrame(rows, "nconst string, tconst string, titleType string, label int, pred double")
    got = {
        r["titleType"]: (
            r["candidates"],
            r["known_for"],
            r["mean_score"],
            r["mean_score_known_for"],
            r["mean_score_other"],
            r["top_picks"],
            r["top_hits"],
            r["top_hit_rate"],
        )
        for r in scores_by_title_type(df, 4).collect()
    }
    expected = _scores_by_type_brute(rows, 4)
    assert got.keys() == expected.keys()
    for kind, values in expected.items():
        assert got[kind] == pytest.approx(values, nan_ok=True)


def test_compare_top_k_matches_brute_force(spark):
    from marquee.operators.analysis import compare_top_k

    # Made-up candidates scored by two rankers; some people have no known-for candidate.
    rng = random.Random(11)
    rows = []
    for p in range(25):
        for t in range(rng.randint(1, 8)):
            label = 1 if (p % 5 and rng.random() < 0.4) else 0
            rows.append((f"nm{p}", f"tt{t}", label, rng.choice([0.5, rng.random()]), rng.choice([0.2, rng.random()])))
    first = spark.createDataFrame([(n, t, l, a) for n, t, l, a, _ in rows], "nconst string, tconst string, label int, pred double")
    second = spark.createDataFrame([(n, t, l, b) for n, t, l, _, b in rows], "nconst string, tconst string, label int, pred double")

    def top_hits(index):
        by_person = {}
        for r in rows:
            by_person.setdefault(r[0], []).append(r)
        out = {}
        for person, items in by_person.items():
            truth = sum(r[2] for r in items)
            if truth == 0:
                continue
            ranked = sorted(items, key=lambda r: (-r[index], r[1]))[:4]
            out[person] = (truth, sum(r[2] for r in ranked))
        return out

    a, b = top_hits(3), top_hits(4)
    expected = {p: (a[p][0], a[p][1], b[p][1], a[p][1] - b[p][1]) for p in a}
    got = {
        r["nconst"]: (r["truth_size"], r["model_hits"], r["heuristic_hits"], r["hit_gain"])
        for r in compare_top_k(first, second, 4, "pred", ("model", "heuristic")).collect()
    }
    assert got == expected
