"""The monthly refresh replaces only refreshed subsidiaries, keeps the others' rows, and a
rerun on the same day leaves every table as it was."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetmart.operators.quality import validate_rows
from fleetmart.operators.schema import conform_columns
from fleetmart.plans import refresh
from fleetmart.plans.common import inputs
from fleetmart.plans.reference import reference_sql
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, normalized


def paths(base):
    return dict(current_table=f"{base}/current", snapshot_table=f"{base}/snapshots",
                publish_table=f"{base}/published", status_path=f"{base}/status")


def test_refresh_keeps_stale_rows_and_reruns_cleanly(spark):
    t = inputs(spark, data_dir("sf0.01"))
    base = tempfile.mkdtemp(prefix="refresh-")
    p = paths(base)
    # Start from a current table holding every subsidiary's October rows.
    october = t.fleet_auto.where(F.col("DATE_FROM") == dt.date(2025, 10, 31)).where(F.col("CD_COMPANY").isNotNull())
    october.write.mode("overwrite").partitionBy("CD_COMPANY").parquet(p["current_table"])

    as_of = dt.date(2025, 12, 2)
    status = {r["subsidiaryCode"]: r for r in refresh.monthly_refresh(spark, t, as_of, **p).collect()}
    current = spark.read.schema(t.fleet_auto.schema).parquet(p["current_table"])
    periods = {r[0]: r[1] for r in current.groupBy("CD_COMPANY").agg(F.collect_set("DATE_FROM")).collect()}
    for sub, row in status.items():
        if row["status"] == "refreshed":
            assert periods[sub] == [row["period"]]
        elif sub in periods:
            assert periods[sub] == [dt.date(2025, 10, 31)]
    assert any(r["status"] == "failed" for r in status.values())

    doc = refresh.status_document(spark, p["status_path"])
    assert doc["as_of"] == "2025-12-02"
    assert {d["subsidiaryCode"]: d["status"] for d in doc["subsidiaries"]} == \
        {k: v["status"] for k, v in status.items()}

    def snapshot():
        return (normalized(spark.read.parquet(p["current_table"]).collect()),
                normalized(spark.read.parquet(p["snapshot_table"]).collect()),
                normalized(spark.read.parquet(p["publish_table"]).collect()),
                spark.read.text(p["status_path"]).collect()[0][0])

    first = snapshot()
    refresh.monthly_refresh(spark, t, as_of, **p)
    assert snapshot() == first


def test_next_working_day_picks_the_next_wave(spark):
    t = inputs(spark, data_dir("sf0.01"))
    base = tempfile.mkdtemp(prefix="refresh-")
    p = paths(base)
    day1 = refresh.monthly_refresh(spark, t, dt.date(2025, 12, 2), **p)
    day2 = refresh.monthly_refresh(spark, t, dt.date(2025, 12, 3), **p)
    done1 = {r[0] for r in day1.where("status = 'refreshed'").select("subsidiaryCode").collect()}
    done2 = {r[0] for r in day2.where("status = 'refreshed'").select("subsidiaryCode").collect()}
    assert done1 and done2 and not (done1 & done2)
    rows = {name: dict(spark.read.parquet(p[name]).groupBy("CD_COMPANY").count().collect())
            for name in ("current_table", "publish_table")}
    assert done1 | done2 <= set(rows["current_table"])
    assert rows["publish_table"] == rows["current_table"]
    assert spark.read.parquet(f"{p['status_path']}_violations").where("as_of = '2025-12-03'").count() > 0
    assert os.path.exists(p["status_path"])


def test_rerun_changes_nothing_and_the_next_day_adds_its_wave(spark):
    runs = {1: {}, 2: {}, 3: {}}
    for run, day, sub, status, current, published in refresh.monthly_refresh_rerun(spark, data_dir("sf0.01")).collect():
        runs[run][sub] = status, current
        assert current == published and (day == dt.date(2025, 12, 3)) == (run == 3)
    assert runs[1] == runs[2]
    loaded = {run: {sub for sub, (_, rows) in by_sub.items() if rows} for run, by_sub in runs.items()}
    assert loaded[1] < loaded[3]
    assert {sub for sub, (status, _) in runs[3].items() if status == "refreshed"} >= loaded[3] - loaded[1]


def test_rules_are_checked_on_the_stored_rows(spark, monkeypatch):
    """Violations are those of the refreshed rows, also for an empty code, repeated rows and missing contracts."""
    t = inputs(spark, data_dir("sf0.001"))
    day, period = dt.date(2025, 12, 2), dt.date(2025, 11, 30)
    rows = [("", "1", period), ("", "1", period), ("A", None, period), ("A", "2", period), ("A", "2", dt.date(2025, 10, 31)),
            ("B", "3", period), (None, "4", period)]
    fleet = conform_columns(spark.createDataFrame(rows, "CD_COMPANY string, CD_CONTRACT string, DATE_FROM date"), t.fleet_auto.schema)
    subsidiaries = spark.createDataFrame([("", 2), ("A", 2), ("B", 9), ("C", 2)], "subsidiaryCode string, REFRESH_WAVE int").withColumn(
        "ISO_COUNTRY_CODE", F.lit("XX"))
    made_up = SimpleNamespace(fleet_auto=fleet, fleet_manual=t.fleet_manual.limit(0), subsidiaries=subsidiaries, holidays=t.holidays)
    checked = []
    monkeypatch.setattr(refresh, "validate_rows", lambda rows, *a, **b: checked.append(rows) or validate_rows(rows, *a, **b))
    p = paths(tempfile.mkdtemp(prefix="refresh-"))
    status = refresh.monthly_refresh(spark, made_up, day, **p)
    expected = validate_rows(refresh.refreshed_rows(made_up, status), refresh.FLEET_RULES, "CD_COMPANY", unique_key=["CD_COMPANY", "CD_CONTRACT"])
    found = spark.read.parquet(f"{p['status_path']}_violations/as_of={day}").select(*expected.columns)
    assert normalized(found.collect()) == normalized(expected.collect())
    assert {(r.CD_COMPANY, r.rows) for r in found.collect()} == {("", 2), ("A", 2)}
    assert any(f"{p['current_table']}/" in file for file in checked[0].inputFiles())


def test_newest_reports_are_looked_up_once_for_all_waves(spark, monkeypatch):
    calls = []
    newest_periods = refresh.newest_periods
    monkeypatch.setattr(refresh, "newest_periods", lambda t: calls.append(t) or newest_periods(t))
    refresh.published_fleet_table(spark, data_dir("sf0.001"))
    assert len(calls) == 1


def test_fleet_is_published_in_a_month_without_waves(spark):
    """Without any wave the table holds the rows that it started with."""
    folder = tempfile.mkdtemp(prefix="no-waves-")
    t = inputs(spark, data_dir("sf0.001"))
    for name in refresh.PUBLISHED_INPUTS:
        table = getattr(t, name)
        (table.withColumn("ISO_COUNTRY_CODE", F.lit(None).cast("string")) if name == "subsidiaries" else table).write.parquet(f"{folder}/{name}.parquet")
    found = refresh.published_fleet_table(spark, folder)
    assert {r[0] for r in found.select("SNAPSHOT_PERIOD").distinct().collect()} == {dt.date(2025, 10, 31)}
    assert {r[0] for r in found.select("ACCOUNT_NAME").distinct().collect()} == {"MASKED"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_fleet_after_all_waves(spark, folder):
    """Several waves, with 1 December a holiday in some countries; a second run publishes the same rows."""
    sql = reference_sql("without_tokens/published_fleet_table")
    found = refresh.published_fleet_table(spark, data_dir(folder))
    first = normalized(found.collect())
    con = duck(data_dir(folder))
    assert_same(found.withColumn("CD_PLATE", F.col("CD_PLATE").isNull()), con, sql)
    plates = {row[-1] for row in con.execute(sql.replace("CD_PLATE IS NULL AS CD_PLATE", "CD_PLATE")).fetchall()} - {None}
    tokens = {row[-1] for row in first} - {None}
    assert len(tokens) == len(plates) and not any(plate in token for plate in plates for token in list(tokens)[:50])
    assert normalized(refresh.published_fleet_table(spark, data_dir(folder)).collect()) == first
