"""Streaming jobs: files arriving in several runs give the same result as one batch,
and a rerun with nothing new changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fleetmart.streaming import jobs
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def _arrive(spark, src_table: str, folder: str, part: int, parts: int, key: str) -> None:
    """Drop one slice of a table into ``folder`` as a new file, as a feed would deliver it."""
    df = spark.read.parquet(os.path.join(data_dir("odd"), f"{src_table}.parquet"))
    piece = df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part)
    out = tempfile.mkdtemp(prefix="piece-")
    piece.coalesce(1).write.mode("overwrite").parquet(out)
    for i, name in enumerate(sorted(n for n in os.listdir(out) if n.endswith(".parquet"))):
        os.replace(os.path.join(out, name), os.path.join(folder, f"{src_table}-{part}-{i}.parquet"))


def test_fleet_ingest_survives_restart(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    base = tempfile.mkdtemp(prefix="ingest-")
    for part in range(2):
        _arrive(spark, "fleet_auto", folder, part, 4, "CD_CONTRACT")
    jobs.ingest_fleet(spark, jobs.read_stream(spark, folder, "fleet_auto"), base)
    for part in range(2, 4):
        _arrive(spark, "fleet_auto", folder, part, 4, "CD_CONTRACT")
    result = jobs.ingest_fleet(spark, jobs.read_stream(spark, folder, "fleet_auto"), base)
    again = jobs.ingest_fleet(spark, jobs.read_stream(spark, folder, "fleet_auto"), base)
    sql = ("SELECT CD_COMPANY, DATE_FROM, count(*) AS rows, count(DISTINCT CD_CONTRACT) AS contracts "
           "FROM fleet_auto WHERE CD_COMPANY IS NOT NULL AND CD_CONTRACT IS NOT NULL "
           "AND DATE_FROM IS NOT NULL GROUP BY 1, 2")
    con = duck(data_dir("odd"))
    assert_same(result, con, sql)
    assert_same(again, con, sql)
    quarantined = spark.read.parquet(os.path.join(base, "quarantine")).count()
    assert quarantined == con.execute(
        "SELECT count(*) FROM fleet_auto WHERE CD_COMPANY IS NULL OR CD_CONTRACT IS NULL "
        "OR DATE_FROM IS NULL").fetchone()[0]


def test_latest_accounting_order_independent(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    target = os.path.join(tempfile.mkdtemp(prefix="latest-"), "table")
    # Newer cut-offs arrive first, older ones later: the older ones must not win.
    for part in (3, 2, 1, 0):
        _arrive(spark, "lease_accounting", folder, part, 4, "cutOffDate")
        result = jobs.upsert_latest_accounting(
            spark, jobs.read_stream(spark, folder, "lease_accounting"), target)
    sql = ("SELECT subsidiaryCode, contractCode, cutOffDate, acquisitionCostAmount, netBookValueAmount FROM ("
           "SELECT *, row_number() OVER (PARTITION BY subsidiaryCode, contractCode ORDER BY cutOffDate DESC "
           "NULLS LAST, acquisitionCostAmount DESC NULLS LAST, netBookValueAmount DESC NULLS LAST) rn "
           "FROM lease_accounting) WHERE rn = 1")
    assert_same(result, duck(data_dir("odd")), sql)


def test_mileage_averages_incremental(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    base = tempfile.mkdtemp(prefix="mileage-")
    for part in range(3):
        _arrive(spark, "mileage_readings", folder, part, 3, "vehicleDelivery_contractCode")
        result = jobs.maintain_mileage_averages(
            spark, jobs.read_stream(spark, folder, "mileage_readings"), base)
    sql = ("SELECT subsidiaryCode, vehicleDelivery_contractCode, vehicleDelivery_vehicleCode, "
           "avg(vehicleDelivery_vehicleMileageCurrent) AS ACT_TOTAL_KM FROM mileage_readings GROUP BY 1, 2, 3")
    assert_same(result, duck(data_dir("odd")), sql)


def test_stream_reads_a_table_stored_as_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="parts-")
    rows = spark.read.parquet(os.path.join(data_dir("odd"), "lease_accounting.parquet"))
    rows.repartition(3).write.parquet(os.path.join(folder, "lease_accounting.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="latest-"), "table")
    found = jobs.upsert_latest_accounting(spark, jobs.read_stream(spark, folder, "lease_accounting"), target)
    assert found.count() == rows.select("subsidiaryCode", "contractCode").distinct().count()


def test_missing_reports_alert_once_after_their_deadline(spark):
    august, september = dt.date(2025, 8, 31), dt.date(2025, 9, 30)
    folder, base = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="alerts-")
    subsidiaries = spark.createDataFrame([("A",), ("B",), ("C",), ("C",)], "subsidiaryCode string")
    schema = "subsidiaryCode string, period date, arrived date"

    def run(today: dt.date, *rows) -> list[tuple]:
        """The alerts on that day, after these rows came in."""
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        found = jobs.alert_missing_reports(spark, stream, subsidiaries, [august, september], today, base)
        return sorted((r.subsidiaryCode, r.period) for r in found.collect())

    # A reports in time, B on the day after its deadline, C not at all. A newer report comes in first.
    assert run(dt.date(2025, 9, 10), ("A", september, dt.date(2025, 10, 1)), (None, august, None)) == []
    late = [("B", august), ("C", august)]
    assert run(dt.date(2025, 9, 11), ("A", august, dt.date(2025, 9, 10)), ("B", august, dt.date(2025, 9, 11))) == late
    assert run(dt.date(2025, 9, 11)) == late
    # A report read after the alert doesn't withdraw it.
    assert run(dt.date(2025, 10, 10), ("C", august, dt.date(2025, 9, 1)), ("B", september, dt.date(2025, 10, 10))) == late
    assert run(dt.date(2025, 10, 11)) == [*late, ("C", september)]
    assert run(dt.date(2025, 10, 12)) == [*late, ("C", september)]
