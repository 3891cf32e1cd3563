"""Land the compressed text dumps as typed tables and audit every column on the way.

A compressed file can be unpacked by one task only, so each is unpacked once: its fields are
written as text first, and both the typed table and the audit read them from there.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import materialize, shuffles_dropped
from marquee.sources.artefacts import publish
from marquee.sources.dumps import DECLARED_SCHEMAS, DUMP_TABLES, DumpPaths, tsv_scan_columns, typed_table


def column_audit(fields: DataFrame, table: str) -> DataFrame:
    """Per declared column of ``table``: rows, missing and unparsable fields and distinct values.

    ``fields`` holds the dump's fields as text, null where they are missing.
    """
    columns = DECLARED_SCHEMAS[table].names
    both = typed_table(fields.select("*", *[F.col(c).alias(f"{c}_text") for c in columns]), table, [f"{c}_text" for c in columns])
    counts = both.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f"{c}_text").isNull()).alias(f"{c}_missing") for c in columns],
        *[F.count_if(F.col(f"{c}_text").isNotNull() & F.col(c).isNull()).alias(f"{c}_unparsable") for c in columns],
        *[F.countDistinct(c).alias(f"{c}_distinct") for c in columns],
    )
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("rows"),
            F.col(f"{c}_missing").alias("missing"),
            F.col(f"{c}_unparsable").alias("unparsable"),
            F.col(f"{c}_distinct").alias("distinct_values"),
        )
        for c in columns
    ]
    return counts.select(F.inline(F.array(*rows)))


def land_dumps(spark: SparkSession, paths: DumpPaths, out: str) -> DataFrame:
    """Write the four typed tables below ``out`` and return the audit of all their columns.

    Fields that are ``\\N`` or empty are missing; all other text stays as it is. Columns are found
    by their header name. The files are unpacked side by side, as each keeps one core busy.
    """

    def land(table: str) -> DataFrame:
        fields = materialize(tsv_scan_columns(spark, paths.path(table), DECLARED_SCHEMAS[table].names), table)
        publish(typed_table(fields, table), f"{out}/{table}.parquet")
        return column_audit(fields, table)

    # The setting is held for all tables at once, since each write would restore it for the others.
    with shuffles_dropped(spark), ThreadPoolExecutor(len(DUMP_TABLES)) as pool:
        audits = list(pool.map(land, DUMP_TABLES))
    return reduce(DataFrame.unionByName, audits)
