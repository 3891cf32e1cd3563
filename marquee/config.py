"""Constants that fix the semantics of the jobs.

All of them are plain defaults: every operator that uses one takes it as a parameter.
"""

from __future__ import annotations

# Credit categories that count as on-screen cast, compared exactly (case-sensitive).
CAST_ROLES: tuple[str, ...] = ("actor", "actress", "self")

# Credit categories that count as creative work: the cast roles plus three crew roles.
CREATIVE_ROLES: tuple[str, ...] = ("actor", "actress", "self", "director", "writer", "producer")

# The title types of the published dumps. Their feature columns keep plain names.
TITLE_TYPES: tuple[str, ...] = (
    "movie", "short", "tvEpisode", "tvMiniSeries", "tvMovie", "tvPilot", "tvSeries", "tvShort", "tvSpecial",
    "video", "videoGame",
)

# Ages are measured against this fixed year, not the clock, so that runs are repeatable.
AS_OF_YEAR: int = 2025

# How many titles a person is "known for"; the published lists hold up to four.
TOP_K: int = 4

# Genres that get their own indicator column in the feature table, matched as whole words.
GENRE_VOCABULARY: tuple[str, ...] = (
    "Drama",
    "Comedy",
    "Action",
    "Adventure",
    "Romance",
    "Thriller",
    "Crime",
    "Horror",
    "Sci-Fi",
    "Fantasy",
    "Animation",
)

# The ranking model's inputs, in the order the feature vector holds them.
MODEL_FEATURES: tuple[str, ...] = (
    "averageRating",
    "numVotes",
    "years_since_release",
    "leadness",
    "is_movie",
    "is_tvseries",
    "genre_count",
)

# Columns that carry the answer and must never be used as model inputs.
LEAKY_COLUMNS: tuple[str, ...] = ("label", "rank_in_known_for")

# Columns the feature builder needs on the labelled credit table.
BASE_REQUIRED_COLUMNS: tuple[str, ...] = (
    "nconst",
    "tconst",
    "primaryTitle",
    "titleType",
    "startYear",
    "genres",
    "averageRating",
    "numVotes",
    "category",
    "min_ordering",
    "same_job_count_on_title",
    "label",
)

# Width of learned node vectors.
EMBEDDING_DIM: int = 64

# Node2vec walk defaults: walks per vertex, nodes per walk, return and in-out parameters.
NUM_WALKS: int = 200
WALK_LENGTH: int = 20
WALK_P: float = 1.0
WALK_Q: float = 1.0

# Skip-gram defaults: context window and passes over the corpus.
SKIPGRAM_WINDOW: int = 10
SKIPGRAM_EPOCHS: int = 1

# Norms below this count as zero when taking a cosine.
COSINE_EPS: float = 1e-8

# Classifier defaults: inverse regularisation strength and iteration budget.
RANKER_C: float = 1.0
RANKER_MAX_ITER: int = 200
RANKER_TOL: float = 1e-10
