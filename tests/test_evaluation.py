"""Held-out evaluation, feature sets, picks for everyone, the saved ranker and landed dumps.

All rows are made up for the tests.
"""

from __future__ import annotations

import gzip
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.config import MODEL_FEATURES
from marquee.operators import model
from marquee.plans import evaluation, queries
from marquee.plans.landing import land_dumps
from marquee.plans.picks import known_for_picks
from marquee.sources.dumps import DumpPaths
from test_model import _cohort, _newton


def test_each_fold_is_scored_by_a_model_of_the_others(spark):
    cohort = _cohort(spark, rows=600)
    got = {r["fold"]: r for r in evaluation.holdout_evaluation(cohort).collect()}
    rows = cohort.toPandas()
    rows = rows[rows.groupby("nconst")["label"].transform("sum") > 0]
    fold = rows["nconst"].map(lambda p: zlib.crc32(p.encode()) % 5)
    assert sum(r["n_rows"] for r in got.values()) == len(rows) and set(got) == set(fold)
    held = min(got)
    train, test = rows[fold != held], rows[fold == held].copy()
    features = list(MODEL_FEATURES)
    sd = train[features].to_numpy(float).std(axis=0)
    beta = _newton(train[features].to_numpy(float), train["label"].to_numpy(float))
    test["score"] = test[features].to_numpy(float) / np.where(sd == 0, 1, sd) @ beta[:-1]
    hits = [
        p.sort_values(["score", "tconst"], ascending=[False, True]).head(4)["label"].sum() / 4 for _, p in test.groupby("nconst")
    ]
    assert got[held]["n_people"] == test["nconst"].nunique() and got[held]["n_rows"] == len(test)
    assert got[held]["accuracy_at_4"] == pytest.approx(np.mean(hits))


def test_one_class_outside_a_fold_is_an_error(spark):
    with pytest.raises(ValueError, match="both classes"):
        evaluation.holdout_evaluation(_cohort(spark).where("label = 1"))
    with pytest.raises(ValueError, match="both classes"):
        evaluation.holdout_evaluation(_cohort(spark).where("false"))


def test_merged_statistics_equal_those_of_all_rows(spark):
    cohort = _cohort(spark)
    merged = model.merged_statistics(model.group_statistics(cohort, MODEL_FEATURES, F.crc32("nconst") % 3).values())
    rows = cohort.toPandas()
    assert merged.class_rows == rows["label"].value_counts().to_dict()
    assert merged.deviations == pytest.approx(rows[list(MODEL_FEATURES)].to_numpy(float).std(axis=0))


def test_feature_sets_share_a_split_and_refuse_labels(spark):
    in_fold = F.crc32(F.col("nconst").cast("binary")) % 5 == 0
    rows = _cohort(spark, rows=600).withColumn("only_held_out", in_fold.cast("int"))
    sets = {"small": ["leadness", "numVotes"], "level": ["leadness", "numVotes", "only_held_out"]}
    got = {r["feature_set"]: tuple(r)[1:] for r in evaluation.compare_feature_sets(rows, sets).collect()}
    assert got["small"] == got["level"] and got["small"][0] > 0
    for column in ("label", "rank_in_known_for"):
        with pytest.raises(ValueError, match="give away"):
            evaluation.compare_feature_sets(rows.withColumn("rank_in_known_for", F.lit(1)), {"leaky": ["leadness", column]})


def test_people_without_a_list_get_picks(spark):
    pairs = _cohort(spark).withColumn("primaryTitle", F.concat(F.lit("Title "), "tconst"))
    unlisted = pairs.where("nconst = 'nm3'").withColumns({"nconst": F.lit("new"), "label": F.lit(0)})
    tied = unlisted.withColumns({"tconst": F.concat(F.lit("a"), "tconst"), "nconst": F.lit("tied"), "leadness": F.lit(0.5), "numVotes": F.lit(9)})
    tied = tied.withColumns({c: F.lit(1) for c in ("averageRating", "years_since_release", "is_movie")})
    names = spark.createDataFrame([("new", "Ann"), ("nm3", "Bo")], "nconst string, primaryName string")
    picks, fit = known_for_picks(pairs.unionByName(unlisted).unionByName(tied), names)
    rows = picks.collect()
    by_rank = lambda p: {r["rank"]: (r["tconst"], r["primaryName"], r["pred"]) for r in rows if r["nconst"] == p}
    assert {k: v[0] for k, v in by_rank("new").items()} == {k: v[0] for k, v in by_rank("nm3").items()}
    assert by_rank("new")[1][1] == "Ann" and by_rank("tied")[1][1] is None and len(by_rank("new")) == 4
    # Equal scores go by title id.
    assert [by_rank("tied")[k][0] for k in (1, 2, 3, 4)] == sorted(r["tconst"] for r in tied.collect())[:4]
    # The unlisted people took no part in the fit.
    cohort = pairs.join(pairs.where("label = 1").select("nconst").distinct(), "nconst", "left_semi")
    assert fit.weights == pytest.approx(model.fit_ranker(cohort).weights, abs=1e-6)


def test_landed_text_stays_as_it_is(spark, scratch_dir):
    dumps = {
        "name_basics": ["extra\tnconst\tprimaryName\tknownForTitles", 'x\tnm1\t"Ann\ttt1', "x\tnm2\t Bo \\ \t\\N", "x\tnm3\tNA\t", "x\tnm3\tNA\t"],
        "title_basics": ["tconst\tprimaryTitle\ttitleType\tstartYear\tgenres", "tt1\tnull\tmovie\t1999.0\t\\N", 'tt2\t"x"\tmovie\t1999\tDrama'],
        "title_ratings": ["tconst\taverageRating\tnumVotes", "tt1\tNaN\t7", "tt2\t\\N\t7"],
        "title_principals": ["tconst\tordering\tnconst\tcategory"],
    }
    for table, lines in dumps.items():
        with gzip.open(f"{scratch_dir}/{table}.tsv.gz", "wt", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    paths = DumpPaths(*[f"{scratch_dir}/{table}.tsv.gz" for table in dumps])
    audit = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in land_dumps(spark, paths, f"{scratch_dir}/out").collect()}
    assert audit["name_basics", "primaryName"] == (4, 0, 0, 3)
    assert audit["name_basics", "knownForTitles"] == (4, 3, 0, 1)
    assert audit["title_basics", "startYear"] == (2, 0, 1, 1)
    assert audit["title_basics", "genres"] == (2, 1, 0, 1)
    assert audit["title_ratings", "averageRating"] == (2, 1, 1, 0)
    assert audit["title_ratings", "numVotes"] == (2, 0, 0, 1)
    assert audit["title_principals", "ordering"] == (0, 0, 0, 0)
    names = spark.read.parquet(f"{scratch_dir}/out/name_basics.parquet/*")
    assert {r["primaryName"] for r in names.collect()} == {'"Ann', " Bo \\ ", "NA"}
