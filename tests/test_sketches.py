"""Approximate statistics stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from fleetmart.plans import sketches
from tests.conftest import data_dir
from tests.oracle import duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_vehicles_within_error(spark, folder):
    src = data_dir(folder)
    got = {r[0]: r[1] for r in sketches.approx_distinct_vehicles(spark, src).collect()}
    exact = dict(duck(src).execute(
        "SELECT CD_COMPANY, count(DISTINCT VIN) FROM fleet_auto WHERE VIN IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(got[k] - e) <= 0.05 * e + 2


@pytest.mark.parametrize("folder", FOLDERS)
def test_return_km_quantiles_within_rank_error(spark, folder):
    src = data_dir(folder)
    con = duck(src)
    got = {r[0]: r[1:] for r in sketches.approx_return_km_quantiles(spark, src).collect()}
    groups = con.execute(
        "SELECT DESC_MAKE, list(REAL_RETURN_KM ORDER BY REAL_RETURN_KM) FROM "
        "(SELECT DISTINCT * FROM used_car_sales) WHERE REAL_RETURN_KM IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(groups)
    for make, values in groups:
        n, p50, p90 = got[make]
        assert n == len(values)
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, p50), (0.9, p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_models_thresholds(spark, folder):
    src = data_dir(folder)
    con = duck(src)
    n = con.execute("SELECT count(*) FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'").fetchone()[0]
    exact = dict(con.execute(
        "SELECT DESC_GENERIC_MODEL, count(*) FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30' "
        "AND DESC_GENERIC_MODEL IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in sketches.approx_top_models(spark, src).collect()}
    for model, c in exact.items():
        if c > 0.01 * n:
            assert model in got
        if c < 0.005 * n:
            assert model not in got
    for model, est in got.items():
        assert abs(est - exact[model]) <= 0.005 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_shared_vehicles_within_error(spark, folder):
    src = data_dir(folder)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sketches.fleet_overlap_by_month(spark, src).collect()}
    months = {}
    for company, month, vins in duck(src).execute(
            "SELECT CD_COMPANY, DATE_FROM, list(DISTINCT VIN) FROM fleet_auto WHERE VIN IS NOT NULL AND DATE_FROM IS NOT NULL "
            "GROUP BY 1, 2").fetchall():
        months.setdefault(company, {})[month] = set(vins)
    exact = {(company, a, b): (len(x & y), len(x - y), len(y - x)) for company, own in months.items()
             for a, x in own.items() for b, y in own.items() if a < b}
    assert got.keys() == exact.keys()
    for key, (both, earlier, later) in exact.items():
        assert all(abs(g - e) <= 0.05 * (both + earlier + later) + 2 for g, e in zip(got[key], (both, earlier, later)))


def test_new_month_leaves_stored_sketches_alone(spark, tmp_path):
    path = str(tmp_path / "sketches")
    kind = "CD_COMPANY string, DATE_FROM date, VIN string"
    october, november = (spark.sql(f"SELECT 'A' AS CD_COMPANY, DATE '{day}' AS DATE_FROM, string(id) AS VIN FROM range({n})").to(
        spark.createDataFrame([], kind).schema) for day, n in (("2025-10-31", 10), ("2025-11-30", 15)))
    sketches.store_month_sketches(october, path)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.glob("sketches/month=2025-10-31/*")}
    sketches.store_month_sketches(november, path)
    assert before == {p: p.stat().st_mtime_ns for p in tmp_path.glob("sketches/month=2025-10-31/*")}
    row, = sketches.overlap_of_months(spark.read.parquet(path)).collect()
    assert tuple(row)[3:] == (10, 0, 5)
