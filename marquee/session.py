"""Spark session helpers and the shared working folder for artefacts and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; all of them are standard Spark options.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    app_name: str = "marquee",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, which is then
    registered as its checkpoint folder; a cluster session without one is an error, because
    a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def artefact_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for the artefacts of ``job`` run over the dumps in ``source``.

    It lies beside the sessions' checkpoint folders, each of which Spark names afresh, so a later
    session over the same input finds what an earlier one wrote.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    root = checkpoint_dir(spark).rstrip("/").rpartition("/")[0]
    return f"{root}/marquee-artefacts/{job}/{digest}"


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


#: One list of written tables per open :func:`temporary_tables` block, the innermost last.
_written: list[list[tuple[SparkSession, str]]] = []


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete, at the end of the block, the tables that :func:`materialize` wrote within it.

    For jobs whose result is written elsewhere before the block ends, since DataFrames that still
    read the deleted tables fail. Also works as a decorator of such a job.
    """
    _written.append([])
    try:
        yield
    finally:
        for spark, path in _written.pop():
            remove(spark, path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within the block, each query deletes its shuffle files when it ends.

    Spark otherwise keeps them until the driver collects its garbage, so that a chain of written
    tables fills the disks with the shuffles of all its steps.
    """
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def materialize(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return it read back.

    This cuts the lineage like a checkpoint, but computes the plan once (an eager RDD
    checkpoint runs it a second time to save it), and the written files give the planner
    a size to choose join strategies from. Each call gets a folder of its own. With ``keep``
    the table outlives the :func:`temporary_tables` block around the call and belongs to the
    next outer one, if any.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/marquee-tables/{uuid.uuid4().hex}"
    for tables in _written[:-1][-1:] if keep else _written[-1:]:
        tables.append((spark, path))
    with shuffles_dropped(spark):
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/{name}")
    return spark.read.parquet(f"{path}/{name}")
