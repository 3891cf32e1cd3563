"""DuckDB SQL stating what the named jobs return, over views of the raw tables.

Each constant is one self-contained query over views named ``name_basics``, ``title_basics``,
``title_ratings``, ``title_principals`` and ``person_vectors`` (the raw, all-text dumps and
the vector cache). They restate the jobs' definitions in plain SQL, so that a second engine
can check the Spark plans; jobs whose output depends on a fitted model or on random walks
have none.
"""

from __future__ import annotations

from marquee.config import EMBEDDING_DIM
from marquee.plans.base import (
    KNOWN_FOR_LABELS_CTE,
    LABELLED_CREDITS_CTE,
    LABELLED_CREDITS_SQL,
    LABELLED_PEOPLE_SQL,
    MODELING_BASE_CTE,
    MODELING_BASE_SQL,
)
from marquee.sources.dumps import TYPED_DUMPS_SQL


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


CAST_LIST = "('actor', 'actress', 'self')"
CREATIVE_LIST = "('actor', 'actress', 'self', 'director', 'writer', 'producer')"

_BASE = (TYPED_DUMPS_SQL, KNOWN_FOR_LABELS_CTE, LABELLED_CREDITS_CTE, MODELING_BASE_CTE)

MODELING_TABLE_CTE = f"""
cast_pair_billing AS (
  SELECT nconst, tconst, min(ordering) AS min_ordering,
         bool_or(coalesce(category IN {CAST_LIST}, false)) AS has_cast
  FROM principals GROUP BY nconst, tconst
),
candidates AS (
  SELECT nconst, tconst, min_ordering FROM cast_pair_billing WHERE has_cast
),
label_set AS (
  SELECT DISTINCT nconst, tconst FROM known_for_labels
),
modeling_table AS (
  SELECT c.nconst, c.tconst, t.primaryTitle, t.titleType, t.startYear, t.genres,
         coalesce(r.averageRating, 0.0) AS averageRating,
         CAST(coalesce(r.numVotes, 0) AS BIGINT) AS numVotes,
         CAST(2025 - coalesce(t.startYear, 2025) AS DOUBLE) AS years_since_release,
         coalesce(1.0 / nullif(CAST(coalesce(c.min_ordering, (SELECT max(min_ordering) FROM candidates) + 5) AS DOUBLE), 0.0), 0.0)
           AS leadness,
         CAST(coalesce(t.titleType = 'movie', false) AS INTEGER) AS is_movie,
         CAST(coalesce(t.titleType = 'tvSeries', false) AS INTEGER) AS is_tvseries,
         CAST(coalesce(length(t.genres) - length(replace(t.genres, ',', '')) + 1, 0) AS INTEGER) AS genre_count,
         CAST(l.nconst IS NOT NULL AS INTEGER) AS label
  FROM candidates c
  LEFT JOIN titles t ON c.tconst = t.tconst
  LEFT JOIN ratings r ON c.tconst = r.tconst
  LEFT JOIN label_set l ON c.nconst = l.nconst AND c.tconst = l.tconst
)"""

_TABLE = (TYPED_DUMPS_SQL, KNOWN_FOR_LABELS_CTE, MODELING_TABLE_CTE)

HEURISTIC_CTE = """
scored AS (
  SELECT nconst, tconst, label, round(averageRating * ln(1 + numVotes) * leadness, 6) AS pred FROM modeling_table
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY pred DESC, tconst) AS rank FROM scored
),
top4 AS (
  SELECT * FROM ranked WHERE rank <= 4
),
truth AS (
  SELECT nconst, count(DISTINCT tconst) AS truth_size FROM scored WHERE label = 1 GROUP BY nconst
),
hits AS (
  SELECT t.nconst, CAST(sum(t.label) AS INTEGER) AS hits, CAST(count(*) AS INTEGER) AS top_size, u.truth_size
  FROM top4 t JOIN truth u ON t.nconst = u.nconst GROUP BY t.nconst, u.truth_size
)"""

_HEURISTIC = _TABLE + (HEURISTIC_CTE,)

COHORT_CTE = """
cohort_people AS (
  SELECT nconst FROM modeling_table GROUP BY nconst HAVING sum(label) > 0
),
cohort AS (
  SELECT m.* FROM modeling_table m JOIN cohort_people USING (nconst)
)"""

# --- ingest and labels ----------------------------------------------------------------------

INGEST_TITLE_BASICS_SQL = _with(TYPED_DUMPS_SQL) + "SELECT * FROM titles"
INGEST_TITLE_RATINGS_SQL = _with(TYPED_DUMPS_SQL) + "SELECT * FROM ratings"
INGEST_TITLE_PRINCIPALS_SQL = _with(TYPED_DUMPS_SQL) + "SELECT * FROM principals"
INGEST_NAME_BASICS_SQL = _with(TYPED_DUMPS_SQL) + "SELECT * FROM names"

KNOWN_FOR_LABELS_SQL = _with(TYPED_DUMPS_SQL, KNOWN_FOR_LABELS_CTE) + "SELECT nconst, tconst, rank_in_known_for FROM known_for_labels"
LABEL_PAIRS_SQL = _with(TYPED_DUMPS_SQL, KNOWN_FOR_LABELS_CTE) + "SELECT nconst, tconst FROM known_for_labels"
PREVIEW_LABELS_SQL = (
    _with(TYPED_DUMPS_SQL, KNOWN_FOR_LABELS_CTE)
    + "SELECT nconst, tconst, rank_in_known_for FROM known_for_labels ORDER BY nconst, rank_in_known_for LIMIT 20"
)

# --- credits and billing --------------------------------------------------------------------

CREATIVE_CREDITS_SQL = (
    _with(TYPED_DUMPS_SQL) + f"SELECT tconst, nconst, category, ordering FROM principals WHERE category IN {CREATIVE_LIST}"
)
CAST_CREDITS_SQL = _with(TYPED_DUMPS_SQL) + f"SELECT tconst, nconst, category, ordering FROM principals WHERE category IN {CAST_LIST}"
MIN_BILLING_ALL_SQL = (
    _with(TYPED_DUMPS_SQL) + "SELECT nconst, tconst, min(ordering) AS min_ordering FROM principals GROUP BY nconst, tconst"
)
MIN_BILLING_CREATIVE_SQL = _with(TYPED_DUMPS_SQL) + (
    f"SELECT nconst, tconst, min(ordering) AS min_ordering FROM principals WHERE category IN {CREATIVE_LIST} GROUP BY nconst, tconst"
)
MIN_BILLING_CAST_SQL = _with(TYPED_DUMPS_SQL) + (
    f"SELECT nconst, tconst, min(ordering) AS min_ordering FROM principals WHERE category IN {CAST_LIST} GROUP BY nconst, tconst"
)
SAME_JOB_COUNTS_SQL = _with(TYPED_DUMPS_SQL) + (
    "SELECT tconst, category, count(*) AS same_job_count_on_title FROM principals "
    f"WHERE category IN {CREATIVE_LIST} GROUP BY tconst, category"
)
TITLE_FEATURES_SQL = _with(TYPED_DUMPS_SQL) + (
    "SELECT t.tconst, t.primaryTitle, t.titleType, t.startYear, t.genres, r.averageRating, r.numVotes "
    "FROM titles t LEFT JOIN ratings r ON t.tconst = r.tconst"
)
CANDIDATE_PAIRS_SQL = _with(*_TABLE) + (
    "SELECT c.nconst, c.tconst, c.min_ordering, t.primaryTitle, t.titleType, t.startYear, t.genres, "
    "r.averageRating, r.numVotes FROM candidates c LEFT JOIN titles t ON c.tconst = t.tconst "
    "LEFT JOIN ratings r ON c.tconst = r.tconst"
)

# --- labelled tables ------------------------------------------------------------------------

MODELING_TABLE_SQL = _with(*_TABLE) + "SELECT * FROM modeling_table"
CHECKED_BASE_LOAD_SQL = _with(*_BASE) + (
    "SELECT * FROM modeling_base"
)
TABLE_SUMMARY_SQL = _with(*_BASE) + (
    "SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT nconst) AS BIGINT) AS n_people, "
    "CAST(count(DISTINCT tconst) AS BIGINT) AS n_titles FROM modeling_base"
)
LABEL_BALANCE_SQL = _with(*_BASE) + (
    "SELECT label, CAST(count(*) AS BIGINT) AS rows FROM modeling_base GROUP BY label ORDER BY label"
)

# --- scalar features ------------------------------------------------------------------------

TITLE_RECENCY_SQL = _with(TYPED_DUMPS_SQL) + (
    "SELECT tconst, CAST(2025 - coalesce(startYear, 2025) AS DOUBLE) AS recency FROM titles"
)
TITLE_POPULARITY_SQL = _with(TYPED_DUMPS_SQL) + (
    "SELECT t.tconst, ln(1 + coalesce(r.numVotes, 0)) AS log_numVotes, "
    "coalesce(r.averageRating, 0.0) * ln(1 + coalesce(r.numVotes, 0)) AS popularity_score "
    "FROM titles t LEFT JOIN ratings r ON t.tconst = r.tconst"
)
TITLE_TYPE_FLAGS_SQL = _with(TYPED_DUMPS_SQL) + (
    "SELECT tconst, CAST(coalesce(titleType = 'movie', false) AS INTEGER) AS is_movie, "
    "CAST(coalesce(titleType = 'tvSeries', false) AS INTEGER) AS is_tvseries FROM titles"
)
GENRE_COUNT_SQL = _with(TYPED_DUMPS_SQL) + (
    "SELECT tconst, CAST(coalesce(length(genres) - length(replace(genres, ',', '')) + 1, 0) AS INTEGER) AS genre_count "
    "FROM titles"
)
LEADNESS_SQL = _with(TYPED_DUMPS_SQL) + (
    "SELECT nconst, tconst, coalesce(1.0 / nullif(CAST(min(ordering) AS DOUBLE), 0.0), 0.0) AS leadness "
    f"FROM principals WHERE category IN {CREATIVE_LIST} GROUP BY nconst, tconst"
)
LEADNESS_IMPUTED_SQL = _with(*_TABLE) + (
    "SELECT nconst, tconst, coalesce(1.0 / nullif(CAST(coalesce(min_ordering, "
    "(SELECT max(min_ordering) FROM candidates) + 5) AS DOUBLE), 0.0), 0.0) AS leadness FROM candidates"
)
BILLING_PROMINENCE_SQL = _with(*_BASE) + (
    "SELECT nconst, tconst, category, coalesce(1.0 / nullif(CAST(same_job_count_on_title AS DOUBLE), 0.0), 0.0) "
    "AS billing_prominence FROM modeling_base"
)
TITLE_NUMERIC_FEATURES_SQL = _with(*_BASE) + (
    "SELECT nconst, tconst, category, label, CAST(2025 - coalesce(startYear, 2025) AS DOUBLE) AS recency, "
    "coalesce(1.0 / nullif(CAST(min_ordering AS DOUBLE), 0.0), 0.0) AS leadness, "
    "coalesce(1.0 / nullif(CAST(same_job_count_on_title AS DOUBLE), 0.0), 0.0) AS billing_prominence, "
    "ln(1 + numVotes) AS log_numVotes, averageRating * ln(1 + numVotes) AS popularity_score FROM modeling_base"
)
ONE_HOT_LEVELS_SQL = _with(*_BASE) + (
    "SELECT DISTINCT 'type' AS prefix, titleType AS level, 'type_' || titleType AS column_name FROM modeling_base "
    "WHERE titleType IS NOT NULL UNION "
    "SELECT DISTINCT 'job' AS prefix, category AS level, 'job_' || category AS column_name FROM modeling_base "
    "WHERE category IS NOT NULL"
)

# --- graph ----------------------------------------------------------------------------------

CAST_EDGES_CTE = f"""
cast_edges AS (
  SELECT nconst, tconst, coalesce(1.0 / nullif(CAST(min(ordering) AS DOUBLE), 0.0), 0.0) AS leadness
  FROM principals
  WHERE category IN {CAST_LIST} AND nconst IS NOT NULL AND tconst IS NOT NULL
  GROUP BY nconst, tconst
)"""

CREDIT_EDGES_SQL = _with(TYPED_DUMPS_SQL, CAST_EDGES_CTE) + "SELECT * FROM cast_edges"
CREATIVE_EDGES_SQL = _with(TYPED_DUMPS_SQL) + (
    "SELECT nconst, tconst, coalesce(1.0 / nullif(CAST(min(ordering) AS DOUBLE), 0.0), 0.0) AS leadness "
    f"FROM principals WHERE category IN {CREATIVE_LIST} AND nconst IS NOT NULL AND tconst IS NOT NULL "
    "GROUP BY nconst, tconst"
)
BASE_EDGES_SQL = _with(*_BASE) + (
    "SELECT DISTINCT nconst, tconst, coalesce(1.0 / nullif(CAST(min_ordering AS DOUBLE), 0.0), 0.0) AS leadness "
    "FROM modeling_base WHERE min_ordering IS NOT NULL"
)
GRAPH_VERTICES_SQL = _with(TYPED_DUMPS_SQL, CAST_EDGES_CTE) + (
    "SELECT DISTINCT nconst AS id, 'person' AS kind FROM cast_edges UNION ALL "
    "SELECT DISTINCT tconst AS id, 'title' AS kind FROM cast_edges"
)
GRAPH_ADJACENCY_SQL = _with(TYPED_DUMPS_SQL, CAST_EDGES_CTE) + (
    "SELECT nconst AS src, tconst AS dst, leadness AS weight FROM cast_edges UNION ALL "
    "SELECT tconst AS src, nconst AS dst, leadness AS weight FROM cast_edges"
)
CAST_LISTS_SQL = _with(TYPED_DUMPS_SQL, CAST_EDGES_CTE) + (
    "SELECT tconst, list_sort(list(DISTINCT nconst)) AS cast, CAST(count(DISTINCT nconst) AS INTEGER) AS cast_size "
    "FROM cast_edges GROUP BY tconst"
)

# --- vectors --------------------------------------------------------------------------------

_EMB = ", ".join(f"emb_{i}" for i in range(EMBEDDING_DIM))
_EMB_SQUARES = " + ".join(f"CAST(emb_{i} AS DOUBLE) * CAST(emb_{i} AS DOUBLE)" for i in range(EMBEDDING_DIM))

VECTOR_COMPONENTS_CTE = f"""
vec AS (
  SELECT nconst, unnest(range({EMBEDDING_DIM})) AS i, CAST(unnest([{_EMB}]) AS DOUBLE) AS v FROM person_vectors
),
idx AS (
  SELECT unnest(range({EMBEDDING_DIM})) AS i
)"""

COSTAR_CTE = """
cast_pairs AS (
  SELECT DISTINCT nconst, tconst FROM cast_edges
),
title_n AS (
  SELECT tconst, count(*) AS n FROM cast_pairs GROUP BY tconst
),
title_sum AS (
  SELECT e.tconst, v.i, sum(v.v) AS s FROM cast_pairs e JOIN vec v ON e.nconst = v.nconst GROUP BY e.tconst, v.i
),
base_pairs AS (
  SELECT DISTINCT nconst, tconst FROM modeling_base
),
pm AS (
  SELECT p.nconst, p.tconst, coalesce(tn.n, 0) AS n, CASE WHEN ce.nconst IS NULL THEN 0 ELSE 1 END AS m
  FROM base_pairs p
  LEFT JOIN title_n tn ON p.tconst = tn.tconst
  LEFT JOIN cast_pairs ce ON p.nconst = ce.nconst AND p.tconst = ce.tconst
),
comp AS (
  SELECT pm.nconst, pm.tconst, idx.i, coalesce(sv.v, 0.0) AS self_v,
         CASE WHEN pm.n - pm.m > 0 THEN (coalesce(ts.s, 0.0) - pm.m * coalesce(sv.v, 0.0)) / (pm.n - pm.m) ELSE 0.0 END
           AS mean_v
  FROM pm CROSS JOIN idx
  LEFT JOIN title_sum ts ON ts.tconst = pm.tconst AND ts.i = idx.i
  LEFT JOIN vec sv ON sv.nconst = pm.nconst AND sv.i = idx.i
),
norms AS (
  SELECT nconst, tconst, sqrt(sum(self_v * self_v)) AS emb_self_norm, sqrt(sum(mean_v * mean_v)) AS emb_costar_norm,
         sum(self_v * mean_v) AS dot
  FROM comp GROUP BY nconst, tconst
),
costar AS (
  SELECT nconst, tconst, emb_self_norm, emb_costar_norm,
         CASE WHEN emb_self_norm < 1e-8 OR emb_costar_norm < 1e-8 THEN 0.0
              ELSE dot / (emb_self_norm * emb_costar_norm) END AS emb_self_costar_cosine
  FROM norms
)"""

_COSTAR = _BASE + (CAST_EDGES_CTE, VECTOR_COMPONENTS_CTE, COSTAR_CTE)

COSTAR_MEAN_SQL = _with(*_COSTAR) + "SELECT nconst, tconst, list(mean_v ORDER BY i) AS costar_mean FROM comp GROUP BY nconst, tconst"
COSTAR_FEATURES_SQL = _with(*_COSTAR) + "SELECT * FROM costar"
COSTAR_FEATURE_ROWS_SQL = _with(*_COSTAR) + (
    "SELECT b.nconst, b.tconst, b.category, b.label, coalesce(c.emb_self_norm, 0.0) AS emb_self_norm, "
    "coalesce(c.emb_costar_norm, 0.0) AS emb_costar_norm, "
    "coalesce(c.emb_self_costar_cosine, 0.0) AS emb_self_costar_cosine "
    "FROM modeling_base b LEFT JOIN costar c ON b.nconst = c.nconst AND b.tconst = c.tconst"
)
VECTOR_NORMS_SQL = f"SELECT nconst, sqrt({_EMB_SQUARES}) AS norm FROM person_vectors"
EMBEDDING_CACHE_LOAD_SQL = f"SELECT nconst, [{_EMB}]::FLOAT[] AS vector FROM person_vectors"
LOOKUP_VECTORS_SQL = _with(*_BASE) + (
    f"SELECT p.nconst, CASE WHEN v.nconst IS NULL THEN [{', '.join('0.0::DOUBLE' for _ in range(EMBEDDING_DIM))}] "
    f"ELSE [{', '.join(f'CAST(v.emb_{i} AS DOUBLE)' for i in range(EMBEDDING_DIM))}] END AS vector, "
    "CAST(v.nconst IS NOT NULL AS INTEGER) AS has_vector "
    "FROM (SELECT DISTINCT nconst FROM modeling_base) p LEFT JOIN person_vectors v ON p.nconst = v.nconst"
)

# --- cohort, model inputs -------------------------------------------------------------------

TRAINING_COHORT_SQL = _with(*_TABLE, COHORT_CTE) + "SELECT * FROM cohort"
MODEL_FEATURE_VECTORS_SQL = _with(*_TABLE, COHORT_CTE) + (
    "SELECT nconst, tconst, label, [CAST(averageRating AS DOUBLE), CAST(numVotes AS DOUBLE), years_since_release, "
    "leadness, CAST(is_movie AS DOUBLE), CAST(is_tvseries AS DOUBLE), CAST(genre_count AS DOUBLE)] AS features "
    "FROM cohort"
)
FEATURE_SCALING_SQL = _with(*_TABLE, COHORT_CTE) + """
SELECT feature, stddev_pop, CASE WHEN stddev_pop = 0 THEN 1.0 ELSE stddev_pop END AS divisor FROM (
  SELECT 'averageRating' AS feature, stddev_pop(averageRating) AS stddev_pop, count(*) AS n FROM cohort
  UNION ALL SELECT 'numVotes', stddev_pop(CAST(numVotes AS DOUBLE)), count(*) FROM cohort
  UNION ALL SELECT 'years_since_release', stddev_pop(years_since_release), count(*) FROM cohort
  UNION ALL SELECT 'leadness', stddev_pop(leadness), count(*) FROM cohort
  UNION ALL SELECT 'is_movie', stddev_pop(CAST(is_movie AS DOUBLE)), count(*) FROM cohort
  UNION ALL SELECT 'is_tvseries', stddev_pop(CAST(is_tvseries AS DOUBLE)), count(*) FROM cohort
  UNION ALL SELECT 'genre_count', stddev_pop(CAST(genre_count AS DOUBLE)), count(*) FROM cohort
) WHERE n > 0
"""
BALANCED_WEIGHTS_SQL = _with(*_TABLE, COHORT_CTE) + (
    "SELECT label, CAST(count(*) AS BIGINT) AS rows, (SELECT count(*) FROM cohort) / (2.0 * count(*)) AS weight "
    "FROM cohort GROUP BY label"
)

# --- ranking --------------------------------------------------------------------------------

TRUTH_SETS_SQL = _with(*_TABLE) + (
    "SELECT nconst, list_sort(list(DISTINCT tconst)) AS truth, CAST(count(DISTINCT tconst) AS INTEGER) AS truth_size "
    "FROM modeling_table WHERE label = 1 GROUP BY nconst"
)
HIT_COUNTS_SQL = _with(*_HEURISTIC) + (
    "SELECT nconst, hits, CAST(top_size + truth_size - hits AS INTEGER) AS union_size, top_size FROM hits"
)
TOP_K_TITLES_SQL = _with(*_HEURISTIC) + (
    "SELECT nconst, tconst, CAST(rank AS INTEGER) AS rank, pred, label FROM top4 "
    "WHERE nconst IN (SELECT nconst FROM scored GROUP BY nconst HAVING sum(label) > 0)"
)
ACCURACY_AT_K_SQL = _with(*_HEURISTIC) + "SELECT coalesce(avg(hits / 4.0), 0.0) AS accuracy_at_4 FROM hits"
JACCARD_AT_K_SQL = _with(*_HEURISTIC) + (
    "SELECT coalesce(avg(hits / (top_size + truth_size - hits)), 0.0) AS mean_jaccard_at_4 FROM hits"
)
RANKING_REPORT_SQL = _with(*_HEURISTIC) + """
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM scored WHERE nconst IN (SELECT nconst FROM truth)) AS n_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM truth) AS n_actors,
  (SELECT coalesce(avg(hits / 4.0), 0.0) FROM hits) AS accuracy_at_4,
  (SELECT coalesce(avg(hits / (top_size + truth_size - hits)), 0.0) FROM hits) AS mean_jaccard_at_4
"""
HEURISTIC_TOP4_SQL = _with(*_BASE) + """
, row_scores AS (
  SELECT nconst, tconst, label,
         round(averageRating * ln(1 + numVotes) * coalesce(1.0 / nullif(CAST(min_ordering AS DOUBLE), 0.0), 0.0), 6)
           AS score
  FROM modeling_base
), pair_scores AS (
  SELECT nconst, tconst, max(score) AS score, max(label) AS label FROM row_scores GROUP BY nconst, tconst
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY score DESC, tconst) AS rank FROM pair_scores
)
SELECT nconst, tconst, CAST(rank AS INTEGER) AS rank, score, label FROM ranked WHERE rank <= 4
"""

# --- analyses -------------------------------------------------------------------------------

FEATURE_DISTRIBUTIONS_SQL = _with(*_TABLE) + """
, vals AS (
  SELECT 'numVotes' AS feature, CAST(numVotes AS DOUBLE) AS v FROM modeling_table
  UNION ALL SELECT 'averageRating', averageRating FROM modeling_table
  UNION ALL SELECT 'years_since_release', years_since_release FROM modeling_table
), bounds AS (
  SELECT feature, min(v) AS lo, max(v) AS hi FROM vals WHERE v IS NOT NULL GROUP BY feature
), binned AS (
  SELECT v.feature,
         CASE WHEN b.hi = b.lo THEN 1
              ELSE least(greatest(CAST(floor((v.v - b.lo) / ((b.hi - b.lo) / 10.0)) AS INTEGER) + 1, 1), 10) END AS bin
  FROM vals v JOIN bounds b ON v.feature = b.feature WHERE v.v IS NOT NULL
), counts AS (
  SELECT feature, bin, count(*) AS rows FROM binned GROUP BY feature, bin
), grid AS (
  SELECT feature, lo, hi, unnest(range(1, 11)) AS bin FROM bounds
)
SELECT g.feature, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 10.0) AS bin_lo,
       g.lo + g.bin * ((g.hi - g.lo) / 10.0) AS bin_hi, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM grid g LEFT JOIN counts c ON g.feature = c.feature AND g.bin = c.bin
"""
LABELS_BY_TITLE_TYPE_SQL = _with(*_TABLE) + (
    "SELECT titleType, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives, "
    "CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS negatives FROM modeling_table GROUP BY titleType"
)
CASE_STUDIES_SQL = _with(*_HEURISTIC) + """
, people AS (
  SELECT DISTINCT nconst FROM scored WHERE label = 1
), published AS (
  SELECT nconst, tconst, min(rank_in_known_for) AS published_rank FROM known_for_labels
  WHERE nconst IN (SELECT nconst FROM people) GROUP BY nconst, tconst
), model AS (
  SELECT nconst, tconst, CAST(rank AS INTEGER) AS model_rank FROM top4 WHERE nconst IN (SELECT nconst FROM people)
), both_sets AS (
  SELECT coalesce(p.nconst, m.nconst) AS nconst, coalesce(p.tconst, m.tconst) AS tconst, p.published_rank, m.model_rank
  FROM published p FULL OUTER JOIN model m ON p.nconst = m.nconst AND p.tconst = m.tconst
)
SELECT b.nconst, b.tconst, b.published_rank, b.model_rank, s.pred
FROM both_sets b LEFT JOIN scored s ON b.nconst = s.nconst AND b.tconst = s.tconst
"""
ACCURACY_BY_DECILE_SQL = _with(*_HEURISTIC) + """
, sizes AS (
  SELECT nconst, count(*) AS size FROM scored GROUP BY nconst
), people AS (
  SELECT h.nconst, h.hits, s.size, ntile(10) OVER (ORDER BY s.size, h.nconst) AS decile
  FROM hits h JOIN sizes s ON h.nconst = s.nconst
)
SELECT CAST(decile AS INTEGER) AS decile, CAST(count(*) AS BIGINT) AS people, CAST(min(size) AS BIGINT) AS min_size,
       CAST(max(size) AS BIGINT) AS max_size, avg(hits / 4.0) AS accuracy
FROM people GROUP BY decile
"""
KNOWN_FOR_COVERAGE_SQL = _with(*_TABLE) + """
, listed AS (
  SELECT DISTINCT nconst, tconst FROM known_for_labels
)
SELECT l.nconst, CAST(count(*) AS BIGINT) AS listed, CAST(count(c.nconst) AS BIGINT) AS among_candidates,
       count(c.nconst) / count(*) AS coverage
FROM listed l LEFT JOIN candidates c ON l.nconst = c.nconst AND l.tconst = c.tconst
GROUP BY l.nconst
"""

LINK_CHECK_SQL = """
WITH listed AS (
  SELECT nconst, unnest(string_split(knownForTitles, ',')) AS id FROM name_basics
),
links AS (
  SELECT 'title_ratings.tconst' AS source, 'title_basics.tconst' AS target, tconst AS id,
         tconst IN (SELECT tconst FROM title_basics) AS found FROM title_ratings
  UNION ALL
  SELECT 'title_principals.tconst', 'title_basics.tconst', tconst,
         tconst IN (SELECT tconst FROM title_basics) FROM title_principals
  UNION ALL
  SELECT 'title_principals.nconst', 'name_basics.nconst', nconst,
         nconst IN (SELECT nconst FROM name_basics) FROM title_principals
  UNION ALL
  SELECT 'name_basics.knownForTitles', 'title_basics.tconst', id,
         id IN (SELECT tconst FROM title_basics) FROM listed
  UNION ALL
  SELECT 'name_basics.knownForTitles', 'title_principals.tconst', id,
         EXISTS (SELECT 1 FROM title_principals p WHERE p.nconst = listed.nconst AND p.tconst = id) FROM listed
)
SELECT source, target, count(id) AS entries, count(id) FILTER (NOT found) AS broken,
       count(DISTINCT id) FILTER (NOT found) AS broken_ids
FROM links GROUP BY source, target
"""


def statements() -> dict[str, str]:
    """Every job's SQL statement, by job name."""
    return {
        "ingest_title_basics": INGEST_TITLE_BASICS_SQL,
        "ingest_title_ratings": INGEST_TITLE_RATINGS_SQL,
        "ingest_title_principals": INGEST_TITLE_PRINCIPALS_SQL,
        "ingest_name_basics": INGEST_NAME_BASICS_SQL,
        "known_for_labels": KNOWN_FOR_LABELS_SQL,
        "label_pairs": LABEL_PAIRS_SQL,
        "preview_labels": PREVIEW_LABELS_SQL,
        "creative_credits": CREATIVE_CREDITS_SQL,
        "cast_credits": CAST_CREDITS_SQL,
        "min_billing_all": MIN_BILLING_ALL_SQL,
        "min_billing_creative": MIN_BILLING_CREATIVE_SQL,
        "min_billing_cast": MIN_BILLING_CAST_SQL,
        "same_job_counts": SAME_JOB_COUNTS_SQL,
        "title_features": TITLE_FEATURES_SQL,
        "candidate_pairs": CANDIDATE_PAIRS_SQL,
        "labelled_credits": LABELLED_CREDITS_SQL,
        "labelled_people": LABELLED_PEOPLE_SQL,
        "modeling_base": MODELING_BASE_SQL,
        "checked_base_load": CHECKED_BASE_LOAD_SQL,
        "modeling_table": MODELING_TABLE_SQL,
        "table_summary": TABLE_SUMMARY_SQL,
        "label_balance": LABEL_BALANCE_SQL,
        "title_recency": TITLE_RECENCY_SQL,
        "title_popularity": TITLE_POPULARITY_SQL,
        "title_type_flags": TITLE_TYPE_FLAGS_SQL,
        "genre_count": GENRE_COUNT_SQL,
        "leadness": LEADNESS_SQL,
        "leadness_imputed": LEADNESS_IMPUTED_SQL,
        "billing_prominence": BILLING_PROMINENCE_SQL,
        "title_numeric_features": TITLE_NUMERIC_FEATURES_SQL,
        "one_hot_levels": ONE_HOT_LEVELS_SQL,
        "credit_edges": CREDIT_EDGES_SQL,
        "creative_edges": CREATIVE_EDGES_SQL,
        "base_edges": BASE_EDGES_SQL,
        "graph_vertices": GRAPH_VERTICES_SQL,
        "graph_adjacency": GRAPH_ADJACENCY_SQL,
        "cast_lists": CAST_LISTS_SQL,
        "costar_mean": COSTAR_MEAN_SQL,
        "costar_features": COSTAR_FEATURES_SQL,
        "costar_feature_rows": COSTAR_FEATURE_ROWS_SQL,
        "vector_norms": VECTOR_NORMS_SQL,
        "embedding_cache_load": EMBEDDING_CACHE_LOAD_SQL,
        "lookup_vectors": LOOKUP_VECTORS_SQL,
        "training_cohort": TRAINING_COHORT_SQL,
        "model_feature_vectors": MODEL_FEATURE_VECTORS_SQL,
        "feature_scaling": FEATURE_SCALING_SQL,
        "balanced_weights": BALANCED_WEIGHTS_SQL,
        "truth_sets": TRUTH_SETS_SQL,
        "hit_counts": HIT_COUNTS_SQL,
        "top_k_titles": TOP_K_TITLES_SQL,
        "accuracy_at_k": ACCURACY_AT_K_SQL,
        "jaccard_at_k": JACCARD_AT_K_SQL,
        "ranking_report": RANKING_REPORT_SQL,
        "heuristic_top4": HEURISTIC_TOP4_SQL,
        "feature_distributions": FEATURE_DISTRIBUTIONS_SQL,
        "labels_by_title_type": LABELS_BY_TITLE_TYPE_SQL,
        "case_studies": CASE_STUDIES_SQL,
        "accuracy_by_decile": ACCURACY_BY_DECILE_SQL,
        "known_for_coverage": KNOWN_FOR_COVERAGE_SQL,
        "link_check": LINK_CHECK_SQL,
    }
