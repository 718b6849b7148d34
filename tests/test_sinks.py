"""Writers round-trip their data; partition refreshes and overwrites are idempotent."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from fleetmart.sources import sinks
from fleetmart.sources.tables import read_table, scan_table
from tests.conftest import data_dir
from tests.oracle import normalized

SCHEMA = "CD_COMPANY STRING, DATE_FROM DATE, CD_CONTRACT STRING, AVG_PRICE_VEHICLE DOUBLE"


def sample(spark):
    return spark.createDataFrame(
        [("A", dt.date(2025, 10, 31), "1", 10.0), ("A", dt.date(2025, 10, 31), "1", 10.0),
         ("B", dt.date(2025, 10, 31), "2", None), (None, dt.date(2025, 11, 30), "3", 3.5),
         ("B", dt.date(2025, 11, 30), None, 1.0)], SCHEMA)


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_export_round_trip(spark, fmt):
    dest = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    df = sample(spark)
    sinks.export_dataset(df, dest, fmt, partition_by=["DATE_FROM", "CD_COMPANY"])
    sinks.export_dataset(df, dest, fmt, partition_by=["DATE_FROM", "CD_COMPANY"])
    back = spark.read.format(fmt).schema(SCHEMA).option("header", "true").load(dest)
    assert normalized(back.select(*df.columns).collect()) == normalized(df.collect())


def test_refresh_partitions_replaces_only_incoming(spark):
    dest = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "t")
    current = spark.createDataFrame([("A", "old-a"), ("B", "old-b")], "sub STRING, v STRING")
    sinks.overwrite_table(current, dest, partition_by=["sub"])
    incoming = spark.createDataFrame([("A", "new-a1"), ("A", "new-a2")], "sub STRING, v STRING")
    sinks.refresh_partitions(incoming, dest, ["sub"])
    once = normalized(spark.read.parquet(dest).select("sub", "v").collect())
    sinks.refresh_partitions(incoming, dest, ["sub"])
    twice = normalized(spark.read.parquet(dest).select("sub", "v").collect())
    assert once == twice == [("A", "new-a1"), ("A", "new-a2"), ("B", "old-b")]


def test_partitions_get_few_files(spark):
    """Sixteen tasks that hold rows of every partition write one file for each."""
    rows = spark.range(0, 8000, 1, 16).selectExpr("id % 5 AS part", "id")
    for write in (sinks.refresh_partitions, lambda df, dest, keys: sinks.export_dataset(df, dest, partition_by=keys),
                  lambda df, dest, keys: sinks.overwrite_table(df, dest, partition_by=keys)):
        dest = os.path.join(tempfile.mkdtemp(prefix="files-"), "t")
        write(rows, dest, ["part"])
        assert len(glob.glob(f"{dest}/part=*/*.parquet")) == 5
        assert spark.read.parquet(dest).count() == 8000


def test_overwrite_replaces_whole_table(spark):
    dest = os.path.join(tempfile.mkdtemp(prefix="overwrite-"), "t")
    sinks.overwrite_table(spark.createDataFrame([(1,), (2,)], "x INT"), dest, partitions=2)
    sinks.overwrite_table(spark.createDataFrame([(3,)], "x INT"), dest)
    assert [r[0] for r in spark.read.parquet(dest).collect()] == [3]


def test_read_and_scan_with_declared_schema(spark):
    df = read_table(spark, data_dir("sf0.001"), "subsidiaries")
    assert df.schema.simpleString().startswith("struct<subsidiaryCode:string")
    df.createOrReplaceTempView("subsidiaries_view")
    assert scan_table(spark, "subsidiaries_view", schema_name="subsidiaries").count() == df.count()
    spark.createDataFrame([("x",)], "subsidiaryCode STRING").createOrReplaceTempView("thin_view")
    with pytest.raises(ValueError):
        scan_table(spark, "thin_view", schema_name="subsidiaries")


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_input_tables_in_other_formats(spark, fmt):
    folder = tempfile.mkdtemp(prefix="inputs-")
    src = read_table(spark, data_dir("odd"), "lease_accounting")
    sinks.export_dataset(src, os.path.join(folder, f"lease_accounting.{fmt}"), fmt)
    back = read_table(spark, folder, "lease_accounting", fmt=fmt)
    assert back.schema == src.schema
    assert normalized(back.collect()) == normalized(src.collect())
