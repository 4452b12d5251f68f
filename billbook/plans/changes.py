"""Writing changes as new table versions.

Parquet has no multi-table commit, so a job never overwrites the folder it
reads. It writes each changed table as a new version folder and records, in a
small manifest, which folders hold the current version of every table. Each
run writes below a folder of its own and overwrites nothing. Tables whose rows are
updated are kept in partitions such that what a job changes lies together: a daily
run finds all due subscriptions in a few months' partitions. Only partitions that
lose or change a row are written anew; the others keep their folders. A run that fails
before its manifest is written left no version behind, and repeating it (ids
are deterministic) writes the same rows again.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from billbook.functions.billing import LIVE_STATUSES, MONEY, OPEN_PAYMENT_STATUSES, OUTSTANDING_STATUSES, WIDE_MONEY
from billbook.operators.outcome import Outcome
from billbook.session import scratch_path
from billbook.sources.schemas import STORED_TABLES
from billbook.sources.tables import BillingTables

MANIFEST = "_versions.json"
PART = "part"
COUNTS = "table_name string, rows_before long, inserted long, updated long, deleted long, rows_after long"


def _by_month(day: str, *kinds: Column) -> Column:
    return F.concat_ws("-", *kinds, F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none")))


def partition_of(name: str) -> Column | None:
    """The partition that a row of a table belongs to; None for tables without partitions."""
    status = F.col("payment_status" if name == "payments" else "status")
    if name == "subscriptions":
        return F.when(status.isin(*LIVE_STATUSES), _by_month("current_period_end", F.lit("live"))).otherwise(F.lit("ended"))
    if name == "invoices":
        return _by_month("due_date", F.when(status.isin(*OUTSTANDING_STATUSES), status).otherwise("closed"))
    if name == "payments":
        return _by_month("created_at", F.when(status.isin(*OPEN_PAYMENT_STATUSES), "open").otherwise("closed"))
    if name == "notifications":
        return _by_month("created_at", F.when(F.col("is_read"), "read").otherwise("unread"))
    return None


def written_schema(name: str) -> T.StructType:
    """Schema of a table that jobs have written: invoices, their lines and payments hold amounts of any size."""
    fields = STORED_TABLES[name].fields
    if name not in ("invoices", "invoice_items", "payments"):
        return T.StructType(fields)
    return T.StructType([T.StructField(f.name, WIDE_MONEY if f.dataType == MONEY else f.dataType) for f in fields])


def new_run_folder(dest: str) -> str:
    """A folder below ``dest`` for the output of one run."""
    return os.path.join(dest, f"run-{uuid.uuid4().hex[:12]}")


def stored_under(spark: SparkSession, folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a frame to ``<folder>/<name>`` and reads it back.

    Rows are then computed once, later outputs read the stored ones, and every
    query plan stays short.
    """

    def store(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return store


def apply_changes(old: DataFrame, upserts: DataFrame | None = None, deletes: DataFrame | None = None) -> DataFrame:
    """New version of a table: old rows whose id is neither updated nor deleted, plus upserts.

    An upserted row replaces every old row with its id, exact copies included.
    """
    if upserts is None and deletes is None:
        return old
    kept = old.join(_changed_ids(upserts, deletes), "id", "left_anti")
    return kept.unionByName(upserts.select(*old.columns)) if upserts is not None else kept


def _changed_ids(upserts: DataFrame | None, deletes: DataFrame | None) -> DataFrame:
    ids = [rows.select(F.col(column).alias("id")) for rows, column in (
        (upserts, "id"), (deletes, deletes.columns[0] if deletes is not None else None),
    ) if rows is not None]
    return reduce(DataFrame.union, ids).distinct()


def _write_partitions(
    t: BillingTables, name: str, folders: list[str], upserts: DataFrame | None, deletes: DataFrame | None, path: str
) -> list[str]:
    """Write the partitions of a table that lose or change a row, and the new rows; return the table's folders.

    New rows of other partitions are added to those as a further folder. A table
    that has no partitions yet is written as a whole, once.
    """
    spark, schema = t.spark, written_schema(name)
    held = {folder: folder.partition(f"/{PART}=")[2] for folder in folders}
    old, kept = t.table(name), []
    if all(held.values()):
        ids = _changed_ids(upserts, deletes)
        touched = {row[0] for row in old.join(ids, "id", "left_semi").select(partition_of(name)).distinct().collect()}
        kept = [folder for folder in folders if held[folder] not in touched]
        changed = [folder for folder in folders if held[folder] in touched]
        old = spark.read.schema(schema).parquet(*changed) if changed else spark.createDataFrame([], schema)
    rows = apply_changes(old, upserts, deletes).withColumn(PART, partition_of(name))
    # Rows of a partition go to few files, and large partitions to several.
    rows.hint("rebalance", PART).write.partitionBy(PART).parquet(path)
    written = spark.read.schema(T.StructType([*schema.fields, T.StructField(PART, T.StringType())])).parquet(path)
    parts = sorted(row[0] for row in written.select(PART).distinct().collect())
    return kept + [f"{path}/{PART}={part}" for part in parts] or [path]


def change_counts(
    name: str, old: DataFrame, upserts: DataFrame | None, deletes: DataFrame | None
) -> DataFrame:
    """``rows_before, inserted, updated, deleted, rows_after`` of applying changes to ``old``.

    ``updated`` and ``inserted`` count upserted rows whose id did or did not
    exist; ``deleted`` counts old rows removed by a delete. The ids of all
    three sides are tagged, unioned and reduced per id in one aggregate.
    """
    parts = [old.select("id", F.lit(1).alias("_o"), F.lit(0).alias("_u"), F.lit(0).alias("_d"))]
    if upserts is not None:
        parts.append(upserts.select("id", F.lit(0).alias("_o"), F.lit(1).alias("_u"), F.lit(0).alias("_d")))
    if deletes is not None:
        parts.append(
            deletes.select(
                F.col(deletes.columns[0]).alias("id"), F.lit(0).alias("_o"), F.lit(0).alias("_u"), F.lit(1).alias("_d")
            )
        )
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    per_id = tagged.groupBy("id").agg(
        F.sum("_o").alias("old_rows"), F.sum("_u").alias("up_rows"), F.max("_d").alias("deleted_id")
    )
    upd = F.col("up_rows") > 0
    counts = per_id.agg(
        F.sum("old_rows").alias("rows_before"),
        F.sum(F.when(upd, F.col("old_rows")).otherwise(0)).alias("replaced"),
        F.sum(F.when(~upd & (F.col("deleted_id") > 0), F.col("old_rows")).otherwise(0)).alias("deleted"),
        F.sum(F.when(F.col("old_rows") == 0, F.col("up_rows")).otherwise(0)).alias("inserted"),
        F.sum(F.when(F.col("old_rows") > 0, F.col("up_rows")).otherwise(0)).alias("updated"),
    )
    c = {k: F.coalesce(F.col(k), F.lit(0)).cast("long") for k in ("rows_before", "replaced", "deleted", "inserted", "updated")}
    return counts.select(
        F.lit(name).alias("table_name"),
        c["rows_before"].alias("rows_before"),
        c["inserted"].alias("inserted"),
        c["updated"].alias("updated"),
        c["deleted"].alias("deleted"),
        (c["rows_before"] - c["replaced"] - c["deleted"] + c["inserted"] + c["updated"]).alias("rows_after"),
    )


@dataclass
class TableVersions:
    """Folders holding the current version of each stored table.

    A table is one folder, or a list of folders whose union is the table (a
    base plus appended deltas), so appending rows never rewrites old ones.
    ``run`` is the folder of the run that wrote the version, with its reports.
    """

    paths: dict[str, str | list[str]]
    run: str | None = None

    def folders(self, name: str) -> list[str]:
        path = self.paths[name]
        return list(path) if isinstance(path, (list, tuple)) else [path]

    def tables(self, spark: SparkSession) -> BillingTables:
        frames = {
            name: spark.read.schema(written_schema(name)).parquet(*self.folders(name)) for name in self.paths
        }
        origins = {name: tuple(self.folders(name)) for name in self.paths}
        return BillingTables(spark, None, "parquet", frames, origins)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Make this the current version of ``folder``."""
        path = os.path.join(folder, MANIFEST)
        entry = {"number": len(read_texts(spark, path)), "paths": self.paths, "run": self.run}
        spark.createDataFrame([(json.dumps(entry),)], "value string").coalesce(1).write.mode("append").text(path)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "TableVersions | None":
        entries = [json.loads(text) for text in read_texts(spark, os.path.join(folder, MANIFEST))]
        if not entries:
            return None
        last = max(entries, key=lambda entry: entry["number"])
        return TableVersions(last["paths"], last["run"])

    @staticmethod
    def of_source(source: str) -> "TableVersions":
        return TableVersions({name: os.path.join(source, f"{name}.parquet") for name in STORED_TABLES})


def read_texts(spark: SparkSession, path: str) -> list[str]:
    """The text files of a folder; none if there is no such folder."""
    try:
        return [row[0] for row in spark.read.text(path, wholetext=True).collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def write_tables(
    t: BillingTables,
    base: TableVersions,
    changes: dict[str, DataFrame],
    deletes: dict[str, DataFrame] | None,
    dest: str,
    fmt: str = "parquet",
    appends: frozenset[str] | set[str] = frozenset(),
    run: str | None = None,
) -> TableVersions:
    """Write every changed table as a new version below ``dest`` and return the versions.

    Files go to the folder ``run``, by default a new one below ``dest``.
    Unchanged tables keep their current folders. Tables named in ``appends``
    only gain new rows (new ids), so only those rows are written, as a delta
    folder added to the table's folders. Of tables with partitions, only those
    partitions are written that lose or change a row. The manifest is written last.
    ``fmt`` is ``parquet`` (the default, readable by ``TableVersions.tables``)
    or ``json`` for export.
    """
    deletes = deletes or {}
    run = run or new_run_folder(dest)
    paths = dict(base.paths)
    for name in STORED_TABLES:
        if name not in changes and name not in deletes:
            continue
        upserts, removed = changes.get(name), deletes.get(name)
        path = os.path.join(run, name)
        if name in appends and removed is None and fmt == "parquet":
            upserts.select(*t.table(name).columns).write.parquet(path)
            paths[name] = base.folders(name) + [path]
        elif partition_of(name) is not None and fmt == "parquet":
            paths[name] = _write_partitions(t, name, base.folders(name), upserts, removed, path)
        else:
            apply_changes(t.table(name), upserts, removed).write.format(fmt).save(path)
            paths[name] = path
    versions = TableVersions(paths, run)
    versions.save(t.spark, dest)
    return versions


def write_changes(
    t: BillingTables,
    base: TableVersions,
    changes: dict[str, DataFrame],
    deletes: dict[str, DataFrame] | None,
    dest: str,
    fmt: str = "parquet",
    appends: frozenset[str] | set[str] = frozenset(),
    run: str | None = None,
) -> tuple[TableVersions, DataFrame]:
    """Write the changed tables as ``write_tables`` does; return the versions and how many rows changed in each."""
    versions = write_tables(t, base, changes, deletes, dest, fmt, appends, run)
    deletes = deletes or {}
    changed = [name for name in STORED_TABLES if name in changes or name in deletes]
    counts = [change_counts(name, t.table(name), changes.get(name), deletes.get(name)) for name in changed]
    none = t.spark.createDataFrame([], COUNTS)
    return versions, reduce(DataFrame.unionByName, counts) if counts else none


def write_outcome(
    t: BillingTables, base: TableVersions, outcome: Outcome, dest: str, fmt: str = "parquet", run: str | None = None
) -> tuple[TableVersions, DataFrame]:
    """Write a transition's outcome: changed tables as new versions, and every request's result.

    The per-request results (accepted and rejected, with reasons) go to
    ``results`` in the run's folder; rows that are not stored tables (for
    example ``rejected`` lists) go to a folder of their name beside it.
    """
    run = run or new_run_folder(dest)
    stored = {k: v for k, v in outcome.changes.items() if k in STORED_TABLES}
    extra = {k: v for k, v in outcome.changes.items() if k not in STORED_TABLES}
    for name, rows in {"results": outcome.result, **extra}.items():
        rows.write.format(fmt).save(os.path.join(run, name))
    return write_changes(t, base, stored, outcome.deleted, dest, fmt, outcome.added, run)


def apply_requests(
    t: BillingTables, judge: Callable[[BillingTables], Outcome], dest: str | None = None, base: TableVersions | None = None
) -> DataFrame:
    """Judge a batch of requests, write what it changes, and return every request's result as written.

    ``judge`` gets the tables and returns the outcome; what it judged is stored
    once and all tables are written from that. ``dest`` is a new scratch folder
    by default, and ``base`` the tables that ``t`` was loaded from.
    ``TableVersions.load(spark, dest)`` gives the tables after the batch.
    """
    dest = dest or scratch_path(t.spark, "changes")
    run = new_run_folder(dest)
    outcome = judge(t.storing(stored_under(t.spark, os.path.join(run, "judged"))))
    write_outcome(t, base or TableVersions.of_source(t.source), outcome, dest, run=run)
    return t.spark.read.schema(outcome.result.schema).parquet(os.path.join(run, "results"))
