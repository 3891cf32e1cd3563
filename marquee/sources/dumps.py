"""The four raw dumps: where they live, how to read them and their declared typed schemas.

A dump arrives either as a tab-separated text file with a header (optionally gzip-compressed,
``\\N`` for NULL) or as a Parquet table whose columns are all text. Either way the jobs
select the columns they use by header name and parse numbers themselves, so extra dump
columns, column order and unparsable values never break a run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.parsing import parse_double, parse_int, parse_long
from marquee.session import materialize

# Table names of the dumps, as the jobs refer to them.
NAME_BASICS = "name_basics"
TITLE_BASICS = "title_basics"
TITLE_RATINGS = "title_ratings"
TITLE_PRINCIPALS = "title_principals"
DUMP_TABLES: tuple[str, ...] = (NAME_BASICS, TITLE_BASICS, TITLE_RATINGS, TITLE_PRINCIPALS)

# File names the dumps are published under.
DUMP_FILE_NAMES: dict[str, str] = {
    NAME_BASICS: "name.basics.tsv.gz",
    TITLE_BASICS: "title.basics.tsv.gz",
    TITLE_RATINGS: "title.ratings.tsv.gz",
    TITLE_PRINCIPALS: "title.principals.tsv.gz",
}

# The typed schema each dump is landed with: the columns the jobs use, in this order.
DECLARED_SCHEMAS: dict[str, T.StructType] = {
    NAME_BASICS: T.StructType(
        [
            T.StructField("nconst", T.StringType()),
            T.StructField("primaryName", T.StringType()),
            T.StructField("knownForTitles", T.StringType()),
        ]
    ),
    TITLE_BASICS: T.StructType(
        [
            T.StructField("tconst", T.StringType()),
            T.StructField("primaryTitle", T.StringType()),
            T.StructField("titleType", T.StringType()),
            T.StructField("startYear", T.IntegerType()),
            T.StructField("genres", T.StringType()),
        ]
    ),
    TITLE_RATINGS: T.StructType(
        [
            T.StructField("tconst", T.StringType()),
            T.StructField("averageRating", T.DoubleType()),
            T.StructField("numVotes", T.LongType()),
        ]
    ),
    TITLE_PRINCIPALS: T.StructType(
        [
            T.StructField("tconst", T.StringType()),
            T.StructField("nconst", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("ordering", T.IntegerType()),
        ]
    ),
}

_TEXT_SUFFIXES = (".tsv", ".tsv.gz", ".tsv.bz2", ".tsv.zst", ".txt", ".txt.gz")
_UNSPLIT_SUFFIXES = (".gz", ".zst")


def _parser_for(data_type: T.DataType):
    if isinstance(data_type, T.IntegerType):
        return parse_int
    if isinstance(data_type, T.LongType):
        return parse_long
    if isinstance(data_type, T.DoubleType):
        return parse_double
    return None


def _typed_column(df: DataFrame, field: T.StructField) -> Column:
    source = df[field.name]
    source_type = df.schema[field.name].dataType
    if isinstance(source_type, T.StringType):
        parser = _parser_for(field.dataType)
        if parser is not None:
            return parser(source).alias(field.name)
        return source.alias(field.name)
    if isinstance(source_type, (T.FloatType, T.DoubleType)) and isinstance(field.dataType, T.DoubleType):
        # An already typed source: NaN is missing, as in the text form.
        return F.nanvl(source.cast("double"), F.lit(None).cast("double")).alias(field.name)
    return source.try_cast(field.dataType).alias(field.name)


def typed_table(raw: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the declared columns of ``table`` from a raw dump by header name and parse them.

    The columns in ``keep`` follow as they are.

    Raises ``ValueError`` naming every declared column the dump lacks.
    """
    schema = DECLARED_SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{table} dump lacks columns: {', '.join(missing)}")
    return raw.select(*[_typed_column(raw, f) for f in schema.fields], *keep)


def tsv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated dump with a header, every column as text.

    ``\\N`` marks NULL. Quotes are literal (a title may start with an unmatched ``"``), and
    no schema is inferred, so a value such as ``NA`` stays text.
    """
    return (
        spark.read.option("sep", "\t")
        .option("header", "true")
        .option("nullValue", "\\N")
        .option("quote", "")
        .option("escape", "")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def tsv_scan_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns of a tab-separated dump as text, selected by header name.

    Fields that are ``\\N`` or empty are NULL. Only one task can unpack a compressed file, so that
    task does nothing else: its lines are dealt to all cores and split there.
    """
    packed = path.lower().endswith(_UNSPLIT_SUFFIXES)
    raw = _unpacked_fields(spark, path) if packed else tsv_scan(spark, path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns: {', '.join(missing)}")
    return raw.select(*columns)


def _unpacked_fields(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a compressed dump as text; lines that repeat the header are no rows."""
    lines = spark.read.text(path)
    first = lines.first()
    header = first["value"] if first else ""
    rows = lines.where((F.col("value") != header) & (F.col("value") != ""))
    # Dealt by line number: dealing rows in turn would first sort the whole file in the one task.
    dealt = rows.withColumn("line", F.monotonically_increasing_id()).repartition(spark.sparkContext.defaultParallelism, "line")
    split = dealt.select(F.split("value", "\t", -1).alias("fields"))
    field = lambda i: F.nullif(F.nullif(F.get("fields", F.lit(i)), F.lit("")), F.lit("\\N"))
    return split.select(*[field(i).alias(name) for i, name in enumerate(header.split("\t"))])


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table."""
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


@dataclass(frozen=True)
class DumpPaths:
    """Where each of the four dumps lives."""

    name_basics: str
    title_basics: str
    title_ratings: str
    title_principals: str

    def path(self, table: str) -> str:
        return getattr(self, table)

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> DumpPaths:
        """Find the dumps in ``root``: ``<table>.parquet`` if present, else the published file name."""
        root = root.rstrip("/")
        found = {}
        for table in DUMP_TABLES:
            parquet = f"{root}/{table}.parquet"
            found[table] = parquet if path_exists(spark, parquet) else f"{root}/{DUMP_FILE_NAMES[table]}"
        return cls(**found)


def read_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one dump and type it with its declared schema."""
    if not path.lower().endswith(_TEXT_SUFFIXES):
        return typed_table(parquet_scan(spark, path), table)
    return typed_table(tsv_scan_columns(spark, path, DECLARED_SCHEMAS[table].names), table)


class Dumps:
    """The four dumps, typed with their declared schemas; each is opened when first asked for.

    A text dump is written as Parquet then, so that a job unpacks and parses it only once.
    """

    def __init__(self, spark: SparkSession, paths: DumpPaths) -> None:
        self._spark, self._paths = spark, paths

    def _table(self, table: str) -> DataFrame:
        path = self._paths.path(table)
        typed = read_dump(self._spark, path, table)
        return materialize(typed, table) if path.lower().endswith(_TEXT_SUFFIXES) else typed

    @cached_property
    def names(self) -> DataFrame:
        return self._table(NAME_BASICS)

    @cached_property
    def titles(self) -> DataFrame:
        return self._table(TITLE_BASICS)

    @cached_property
    def ratings(self) -> DataFrame:
        return self._table(TITLE_RATINGS)

    @cached_property
    def principals(self) -> DataFrame:
        return self._table(TITLE_PRINCIPALS)


def read_dumps(spark: SparkSession, root: str | DumpPaths) -> Dumps:
    """The four dumps of a folder (or explicit paths), typed with their declared schemas."""
    return Dumps(spark, root if isinstance(root, DumpPaths) else DumpPaths.in_folder(spark, root))


# DuckDB SQL that types the four dumps exactly as :func:`typed_table` does, as common table
# expressions named names, titles, ratings and principals over views of the raw dumps.
TYPED_DUMPS_SQL = r"""
names AS (
  SELECT nconst, primaryName, knownForTitles FROM name_basics
),
titles AS (
  SELECT tconst, primaryTitle, titleType,
         CASE WHEN regexp_full_match(startYear, '[+-]?[0-9]+') THEN TRY_CAST(startYear AS INTEGER) END AS startYear,
         genres
  FROM title_basics
),
ratings AS (
  SELECT tconst,
         CASE WHEN regexp_full_match(averageRating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(averageRating AS DOUBLE) END AS averageRating,
         CASE WHEN regexp_full_match(numVotes, '[+-]?[0-9]+') THEN TRY_CAST(numVotes AS BIGINT) END AS numVotes
  FROM title_ratings
),
principals AS (
  SELECT tconst, nconst, category,
         CASE WHEN regexp_full_match(ordering, '[+-]?[0-9]+') THEN TRY_CAST(ordering AS INTEGER) END AS ordering
  FROM title_principals
)"""
