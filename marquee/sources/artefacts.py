"""Artefact sinks and loaders: Parquet tables, the metrics record and checked reloads.

A published artefact is a folder of versions, of which the latest complete one counts. A run
writes a new version beside the others, so a failed write leaves the previous one in place and
tables that were read before a rerun stay readable.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.config import BASE_REQUIRED_COLUMNS
from marquee.session import remove, shuffles_dropped

log = logging.getLogger(__name__)

#: Versions of an artefact that stay readable after this process has published newer ones.
KEPT_VERSIONS = 3
_published: dict[str, list[str]] = defaultdict(list)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_actors", T.LongType()),
        T.StructField("accuracy_at_4", T.DoubleType()),
        T.StructField("mean_jaccard_at_4", T.DoubleType()),
    ]
)


def parquet_sink(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` as Parquet and return the number of rows written.

    The count is read back from the written files, which Spark answers from the Parquet
    footers without decoding the data.
    """
    with shuffles_dropped(df.sparkSession):
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    rows = df.sparkSession.read.parquet(path).count()
    log.info("wrote %d rows to %s", rows, path)
    return rows


def new_version(path: str) -> str:
    """A folder for the next version of the artefact at ``path``; names sort by time."""
    return f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The latest version of the artefact at ``path`` that was written to its end, if any."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return max((f.getPath().getParent().toString() for f in found or ()), default=None)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the latest version of the artefact at ``path`` and return it read back.

    Of the versions that this process wrote, the last few stay, so that tables handed out lately
    can still be read; versions of other processes are never touched.
    """
    version = new_version(path)
    log.info("%s: wrote %d rows", path, parquet_sink(df, version))
    _expire(df.sparkSession, path, version)
    return df.sparkSession.read.parquet(version)


def _expire(spark: SparkSession, path: str, version: str) -> None:
    """Note a new version and delete this process's oldest beyond :data:`KEPT_VERSIONS`."""
    _published[path].append(version)
    while len(_published[path]) > KEPT_VERSIONS:
        remove(spark, _published[path].pop(0))


def written_once(
    spark: SparkSession, path: str, make: Callable[[], DataFrame], written: list[str] | None = None, by: str | None = None
) -> DataFrame:
    """The artefact at ``path``; it is made and written, split by column ``by``, unless an earlier run finished it.

    What this call writes is added to ``written``, for callers that delete their steps at the end.
    """
    version = latest_version(spark, path)
    if version is None:
        version = new_version(path)
        writer = make().write
        with shuffles_dropped(spark):
            (writer.partitionBy(by) if by else writer).parquet(version)
        if written is not None:
            written.append(version)
    return spark.read.parquet(version)


def input_version(spark: SparkSession, *paths: str) -> str:
    """A short name for the present content of ``paths``, from the sizes and times of their files."""
    seen = []
    for path in paths:
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(root):
            found = files.listFiles(root, True)
            while found.hasNext():
                status = found.next()
                seen.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:16]


def publish_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Write a metrics record as the latest version of the artefact at ``path``; returns it read back."""
    version = new_version(path)
    metrics_json_sink(metrics, version)
    _expire(metrics.sparkSession, path, version)
    return read_metrics(metrics.sparkSession, version)


def checked_scan(
    spark: SparkSession, path: str, required: Sequence[str] = BASE_REQUIRED_COLUMNS
) -> DataFrame:
    """Load a Parquet table, refusing it unless it has every ``required`` column.

    The check looks at the schema only, before any data is read; the error names every
    missing column. Extra columns pass through unchanged.
    """
    df = spark.read.parquet(path)
    return require_columns(df, required, what=path)


def require_columns(df: DataFrame, required: Sequence[str], what: str = "table") -> DataFrame:
    """Return ``df`` if it has every ``required`` column, else raise ``ValueError`` naming all missing ones."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(sorted(missing))}")
    return df


def metrics_json_sink(metrics: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the one-row metrics record as a JSON object."""
    metrics.coalesce(1).write.mode("overwrite").json(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics record written by :func:`metrics_json_sink` back as one typed row."""
    df = spark.read.schema(METRICS_SCHEMA).json(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in METRICS_SCHEMA.fields])
