"""End-to-end checks on a hand-sized set of dumps with values worked out by hand.

The rows are made up for the test. They are written as gzip tab-separated dumps, so the
text reader (NULL token, literal quotes, words such as NA) is exercised too.
"""

from __future__ import annotations

import gzip
import math
import os

import pytest
from marquee.operators import ranking
from marquee.operators.credits import min_billing
from marquee.operators.graph import credit_edges
from marquee.operators.labels import ranked_labels
from marquee.plans import base, candidates
from marquee.sources.dumps import DumpPaths, read_dump, read_dumps

# Made-up dumps; "\N" is the dumps' NULL token.
NAMES = [
    ["nconst", "primaryName", "knownForTitles"],
    ["nm1", "Ann", "tt2,tt1,tt9"],
    ["nm2", "Bo", "tt1"],
    ["nm3", "Cy", "\\N"],
    ["nm4", "Di", "tt1"],
]
TITLES = [
    ["tconst", "primaryTitle", "titleType", "startYear", "genres"],
    ["tt1", "Alpha", "movie", "2000", "Drama,Sci-Fi"],
    ["tt2", '"Beta', "tvSeries", "\\N", "\\N"],
    ["tt3", "NA", "short", "2030", "Melodrama"],
]
RATINGS = [
    ["tconst", "averageRating", "numVotes"],
    ["tt1", "8.0", "99"],
    ["tt3", "5.0", "0"],
]
PRINCIPALS = [
    ["tconst", "ordering", "nconst", "category"],
    ["tt1", "1", "nm1", "composer"],
    ["tt1", "2", "nm1", "director"],
    ["tt1", "4", "nm1", "actress"],
    ["tt1", "3", "nm2", "actor"],
    ["tt1", "5", "nm3", "actor"],
    ["tt1", "6", "nm4", "director"],
    ["tt2", "\\N", "nm1", "self"],
    ["tt3", "0", "nm2", "actor"],
    ["tt8", "2", "nm2", "actor"],
]


def _write(path: str, rows: list[list[str]]) -> None:
    with gzip.open(path, "wt", encoding="utf-8") as out:
        for row in rows:
            out.write("\t".join(row) + "\n")


@pytest.fixture(scope="module")
def dumps(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("dumps")
    files = {
        "name_basics": ("name.basics.tsv.gz", NAMES),
        "title_basics": ("title.basics.tsv.gz", TITLES),
        "title_ratings": ("title.ratings.tsv.gz", RATINGS),
        "title_principals": ("title.principals.tsv.gz", PRINCIPALS),
    }
    for name, rows in files.values():
        _write(os.path.join(folder, name), rows)
    paths = DumpPaths.in_folder(spark, str(folder))
    assert paths.title_basics.endswith("title.basics.tsv.gz")
    return read_dumps(spark, paths)


def test_packed_dump_is_dealt_out_and_unpacked_once(spark, dumps, tmp_path):
    path = str(tmp_path / "title.principals.tsv.gz")
    _write(path, PRINCIPALS)
    assert read_dump(spark, path, "title_principals").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert not any(f.endswith(".gz") for f in dumps.principals.inputFiles())


def test_packed_dump_is_split_by_all_cores(spark, tmp_path):
    path = str(tmp_path / "title.principals.tsv.gz")
    _write(path, PRINCIPALS)
    plan = read_dump(spark, path, "title_principals")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("split(value") < plan.index("Exchange hashpartitioning(line") < plan.index("FileScan text")


def test_packed_row_without_any_field_is_a_row(spark, tmp_path):
    path = str(tmp_path / "title.ratings.tsv.gz")
    _write(path, [["tconst", "averageRating", "numVotes"], ["", "", ""], ["tt1", "\\N", "7"]])
    rows = read_dump(spark, path, "title_ratings").collect()
    assert {tuple(r) for r in rows} == {(None, None, None), ("tt1", None, 7)}


def test_text_dump_keeps_quotes_and_na_words(dumps):
    titles = {r["tconst"]: r for r in dumps.titles.collect()}
    assert titles["tt2"]["primaryTitle"] == '"Beta'
    assert titles["tt3"]["primaryTitle"] == "NA"
    assert titles["tt2"]["startYear"] is None and titles["tt2"]["genres"] is None
    assert titles["tt3"]["startYear"] == 2030


def test_ranked_labels_keep_list_order_and_uncredited_titles(dumps):
    rows = {(r["nconst"], r["tconst"]): r["rank_in_known_for"] for r in ranked_labels(dumps.names).collect()}
    assert len(rows) == 5
    assert rows[("nm1", "tt2")] == 0 and rows[("nm1", "tt1")] == 1 and rows[("nm1", "tt9")] == 2


def test_billing_scopes(dumps):
    def best(roles):
        row = min_billing(dumps.principals, roles).where("nconst = 'nm1' AND tconst = 'tt1'").first()
        return row["min_ordering"]

    assert best(None) == 1
    assert best(("actor", "actress", "self", "director", "writer", "producer")) == 2
    assert best(("actor", "actress", "self")) == 4


def test_labelled_credit_table(dumps):
    d = dumps
    before = base.labelled_credits(d.names, d.titles, d.ratings, d.principals)
    assert before.count() == 7
    mb = base.modeling_base(d.names, d.titles, d.ratings, d.principals)
    rows = mb.collect()
    assert len(rows) == 6
    assert sum(r["label"] for r in rows) == 5
    assert {r["nconst"] for r in rows} == {"nm1", "nm2", "nm4"}
    assert all(r["tconst"] != "tt8" for r in rows)
    assert len([r for r in rows if r["nconst"] == "nm1" and r["tconst"] == "tt1"]) == 2


def test_repeated_credits_stay_repeated(dumps):
    d = dumps
    twice = d.principals.unionByName(d.principals.where("nconst = 'nm2' AND tconst = 'tt1'"))
    rows = base.modeling_base(d.names, d.titles, d.ratings, twice).where("tconst = 'tt1'").collect()
    assert sorted((r["nconst"], r["category"], r["same_job_count_on_title"]) for r in rows) == [
        ("nm1", "actress", 1),
        ("nm1", "director", 2),
        ("nm2", "actor", 3),
        ("nm2", "actor", 3),
        ("nm4", "director", 2),
    ]


def test_candidate_table(dumps):
    d = dumps
    mt = {(r["nconst"], r["tconst"]): r for r in candidates.modeling_table(d.names, d.titles, d.ratings, d.principals).collect()}
    assert len(mt) == 6
    assert sum(r["label"] for r in mt.values()) == 3
    assert mt[("nm2", "tt8")]["primaryTitle"] is None
    assert mt[("nm1", "tt2")]["leadness"] == pytest.approx(0.1)
    assert mt[("nm2", "tt3")]["leadness"] == 0.0
    assert mt[("nm1", "tt1")]["years_since_release"] == 25.0
    assert mt[("nm1", "tt2")]["years_since_release"] == 0.0
    assert mt[("nm2", "tt3")]["years_since_release"] == -5.0
    assert [mt[(n, t)]["genre_count"] for n, t in [("nm1", "tt1"), ("nm1", "tt2"), ("nm2", "tt3")]] == [2, 0, 1]
    assert mt[("nm1", "tt1")]["is_movie"] == 1 and mt[("nm1", "tt2")]["is_tvseries"] == 1


def _fixture_vectors(spark):
    # Made-up two-wide person vectors.
    return spark.createDataFrame([("nm1", 3.0, 4.0), ("nm2", 1.0, 0.0)], "nconst string, emb_0 float, emb_1 float")


def test_ranking_report_on_scored_rows(spark):
    # Made-up scores; t4 and t5 tie, and c has no known-for title.
    scored = spark.createDataFrame(
        [
            ("a", "t1", 1, 0.9),
            ("a", "t2", 0, 0.8),
            ("a", "t3", 1, 0.7),
            ("a", "t4", 0, 0.6),
            ("a", "t5", 1, 0.6),
            ("b", "t1", 1, 0.2),
            ("b", "t2", 0, 0.9),
            ("c", "t1", 0, 0.5),
        ],
        "nconst string, tconst string, label int, pred double",
    )
    report = ranking.ranking_report(scored).first()
    assert report["n_rows"] == 7 and report["n_actors"] == 2
    assert report["accuracy_at_4"] == pytest.approx(0.375)
    assert report["mean_jaccard_at_4"] == pytest.approx(0.45)
    hits = {r["nconst"]: r for r in ranking.hit_counts(ranking.per_title(scored)).collect()}
    assert set(hits) == {"a", "b"}
    assert (hits["a"]["hits"], hits["a"]["union_size"], hits["a"]["top_size"]) == (2, 5, 4)
    assert (hits["b"]["hits"], hits["b"]["union_size"], hits["b"]["top_size"]) == (1, 2, 2)
