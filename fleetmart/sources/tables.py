"""Readers for the input tables.

``read_table`` reads ``<folder>/<name>.parquet`` (or any other format) with the
table's declared schema, so the scan never infers types and Parquet column
pruning and filter pushdown apply to every query built on top.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetmart.sources.schemas import TABLE_SCHEMAS


def _ddl(name: str) -> str:
    return " ".join(TABLE_SCHEMAS[name].split())


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               file_name: str | None = None) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema.

    ``fmt`` is any Spark file format (``parquet``, ``orc``, ``csv`` with a
    header line, ``json``); the table is a file or a folder of files named
    ``<name>.<fmt>`` unless ``file_name`` says otherwise.
    """
    path = os.path.join(folder, file_name or f"{name}.{fmt}")
    reader = spark.read.schema(_ddl(name)).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def scan_table(spark: SparkSession, name: str, database: str | None = None,
               schema_name: str | None = None) -> DataFrame:
    """Read a catalog table, optionally in ``database``.

    When ``schema_name`` names a declared input schema, the table's columns are
    checked against it so a drifting catalog table fails here, not deep in a job.
    """
    qualified = f"{database}.{name}" if database else name
    df = spark.table(qualified)
    if schema_name:
        wanted = [f.strip().split(" ")[0] for f in _ddl(schema_name).split(",")]
        have = {c.lower() for c in df.columns}
        missing = [c for c in wanted if c.lower() not in have]
        if missing:
            raise ValueError(f"{qualified} lacks declared columns: {missing}")
    return df


class TableSet:
    """Lazy access to the input tables of one folder.

    ``tables.fleet_auto`` reads ``fleet_auto`` once per job with its declared
    schema; repeated access returns the same DataFrame so Spark can reuse the
    scan's exchange when a plan reads a table twice.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name, self.fmt)
        return self._cache[name]


class CatalogTables(TableSet):
    """The same access to input tables that are registered in the catalog, in ``database``."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, name, self.folder, name)
        return self._cache[name]


def register_tables(spark: SparkSession, folder: str, database: str, names: Sequence[str], location: str) -> CatalogTables:
    """Make the Parquet tables ``names`` of ``folder`` known to the catalog as tables of ``database``.

    The tables stay where they are. A new database gets ``location`` as its folder.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :location", args={"location": location})
    for name in names:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", os.path.join(folder, f"{name}.parquet"), "parquet")
    return CatalogTables(spark, database)
