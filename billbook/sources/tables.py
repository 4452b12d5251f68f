"""Typed scans of the billing tables.

``BillingTables`` is a bundle of lazy DataFrames, one per stored table and
request log. Nothing is read until an action runs, so an operator that touches
two tables scans only those two, and only the columns it projects.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billbook.sources.schemas import ALL_SCHEMAS

# Catalogue tables above this many rows are not broadcast; joins with them are
# left to the planner (sort-merge, or adaptive broadcast from runtime sizes).
BROADCAST_ROW_LIMIT = 200_000

# Outcome of the size check per stored table path, so jobs over the same
# folder check a catalogue once per process.
_SIZE_CHECKS: dict[tuple[str, str, str, int], bool] = {}


def read_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema from ``<source>/<name>.<fmt>``.

    ``fmt`` is ``parquet`` or ``json`` for files, or ``jdbc`` with ``source``
    as the JDBC URL; JDBC columns are cast to the declared types.
    """
    schema = ALL_SCHEMAS[name]
    if fmt == "jdbc":
        raw = spark.read.format("jdbc").option("url", source).option("dbtable", name).load()
        return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    path = os.path.join(source, f"{name}.{fmt}")
    return spark.read.schema(schema).format(fmt).load(path)


@dataclass
class BillingTables:
    """Lazy handles on the billing tables of one source folder (or in-memory frames)."""

    spark: SparkSession
    source: str | None = None
    fmt: str = "parquet"
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    origins: dict[str, tuple[str, ...]] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _small: dict[tuple[str, int], bool] = field(default_factory=dict, repr=False)
    store: Callable[[DataFrame, str], DataFrame] | None = field(default=None, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            if self.source is None:
                raise KeyError(f"no table {name!r} in this bundle")
            self._cache[name] = read_table(self.spark, self.source, name, self.fmt)
        return self._cache[name]

    def replace(self, **frames: DataFrame) -> "BillingTables":
        """A new bundle where the named tables are replaced by the given frames."""
        merged = {**self.overrides, **frames}
        origins = {k: v for k, v in self.origins.items() if k not in frames}
        bundle = BillingTables(self.spark, self.source, self.fmt, merged, origins, store=self.store)
        bundle._cache.update(self._cache)
        bundle._small.update({k: v for k, v in self._small.items() if k[0] not in frames})
        return bundle

    def storing(self, store: Callable[[DataFrame, str], DataFrame]) -> "BillingTables":
        """The same tables, for operators that store what they judge with ``store(frame, name)``."""
        bundle = self.replace()
        bundle.store = store
        return bundle

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """Judged rows that several outputs derive from: stored once and read back if the bundle has a store."""
        return frame if self.store is None else self.store(frame, name)

    def small(self, name: str, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
        """The table marked for broadcast when its row count is proven below ``limit``.

        The check reads at most ``limit + 1`` rows once per bundle; a table
        that is larger is returned unmarked so the planner picks the join.
        """
        df = self.table(name)
        return F.broadcast(df) if self.is_small(name, limit) else df

    def is_small(self, name: str, limit: int = BROADCAST_ROW_LIMIT) -> bool:
        """Whether the table has at most ``limit`` rows (checked once, then remembered)."""
        df = self.table(name)
        local = (name, limit)
        if local not in self._small:
            if name in self.origins:
                stored, where = True, "|".join(self.origins[name])
            else:
                stored, where = name not in self.overrides and self.source is not None, self.source or ""
            key = (where, self.fmt, name, limit)
            if stored and key in _SIZE_CHECKS:
                self._small[local] = _SIZE_CHECKS[key]
            else:
                self._small[local] = df.limit(limit + 1).count() <= limit
                if stored:
                    _SIZE_CHECKS[key] = self._small[local]
        return self._small[local]


def load_tables(spark: SparkSession, source: str, fmt: str = "parquet") -> BillingTables:
    """Bundle of the billing tables stored below ``source``."""
    return BillingTables(spark, source, fmt)
