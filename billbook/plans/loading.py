"""Loading the stored billing tables into curated tables with a quarantine.

Each table is read with its declared schema; exact repeated rows are kept
once; every remaining row is judged by the declared rules. Rows that break a
rule go to the quarantine folder with their table, id and first reason; the
rest get the database defaults for NULL defaulted columns and are written as
curated tables. The output is deterministic, so a rerun writes the same rows;
it needs a new folder, as nothing is overwritten.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billbook.operators.quality import fill_defaults, violation_reason
from billbook.sources.schemas import STORED_TABLES
from billbook.sources.tables import read_table


def _counts(table: str, rows_read: int, kept: int, quarantined: int) -> tuple:
    return (table, rows_read, rows_read - kept - quarantined, quarantined, kept)


def load_billing_tables(
    spark: SparkSession, source: str, dest: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Validate every stored table and return per-table load counts.

    With ``dest`` the curated tables are written to ``<dest>/curated/<table>``
    and rejected rows to ``<dest>/quarantine/table_name=<table>``. The counts
    satisfy ``rows_read = copies_dropped + rows_quarantined + rows_kept``.

    The de-duplicated, judged rows of a table are kept (memory and disk) while
    they are counted and both outputs are written, so each table is
    de-duplicated once.
    """
    rows = []
    for table in STORED_TABLES:
        raw = read_table(spark, source, table, fmt)
        judged = raw.distinct().withColumn("_reason", violation_reason(table))
        rows_read = raw.count()
        if dest is None:
            c = judged.agg(
                F.count(F.lit(1)).alias("n"), F.count_if(F.col("_reason").isNotNull()).alias("q")
            ).first()
            rows.append(_counts(table, rows_read, c["n"] - c["q"], c["q"]))
            continue
        judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One aggregate fills the cache and gives the counts; both writes read the cache.
            c = judged.agg(
                F.count(F.lit(1)).alias("n"), F.count_if(F.col("_reason").isNotNull()).alias("q")
            ).first()
            curated = os.path.join(dest, "curated", table)
            quarantine = os.path.join(dest, "quarantine", f"table_name={table}")
            fill_defaults(judged.where(F.col("_reason").isNull()).drop("_reason"), table).write.parquet(curated)
            judged.where(F.col("_reason").isNotNull()).select(
                "id", F.col("_reason").alias("reason")
            ).write.parquet(quarantine)
        finally:
            judged.unpersist()
        rows.append(_counts(table, rows_read, c["n"] - c["q"], c["q"]))
    schema = "table_name string, rows_read long, copies_dropped long, rows_quarantined long, rows_kept long"
    return spark.createDataFrame(rows, schema)


def read_quarantine(spark: SparkSession, dest: str) -> DataFrame:
    """Quarantined rows of every table: ``table_name, id, reason``."""
    return spark.read.parquet(os.path.join(dest, "quarantine")).select("table_name", "id", "reason")
