"""Learned models meet their held-out accuracy targets."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from fleetmart.plans import models
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fuel_type_model_accuracy(spark, folder):
    src = data_dir(folder)
    out = models.fuel_type_model(spark, src)
    held = out.where(F.col("DESC_FUELTYPE").isNotNull()).select("DESC_FUELTYPE", "predicted_fuel").collect()
    assert held
    accuracy = sum(r[0] == r[1] for r in held) / len(held)
    assert accuracy >= 0.95
    labels = {r[0] for r in duck(src).execute(
        "SELECT DISTINCT DESC_FUELTYPE FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30' "
        "AND DESC_FUELTYPE IS NOT NULL").fetchall()}
    assert {r[0] for r in out.select("predicted_fuel").distinct().collect()} <= labels
    unlabelled = duck(src).execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30') "
        "WHERE DESC_FUELTYPE IS NULL").fetchone()[0]
    assert out.where(F.col("DESC_FUELTYPE").isNull()).count() == unlabelled


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_resale_price_model_beats_residual_value(spark, folder):
    src = data_dir(folder)
    out = models.resale_price_model(spark, src)
    sales = spark.read.parquet(f"{src}/used_car_sales.parquet").distinct().where(
        "CAR_SOLD_Y_N = 'Y' AND USED_CAR_SALE_AMOUNT IS NOT NULL AND USED_CAR_SALE_DATE >= DATE '2025-06-01'")
    assert out.count() == sales.count()
    rows = (out.alias("o").join(sales.alias("s"), ["CD_COMPANY", "CD_CONTRACT", "USED_CAR_SALE_DATE"])
            .select("o.predicted_price", "s.USED_CAR_SALE_AMOUNT", "s.RV_BASE_AMOUNT").collect())
    model_err = statistics.median(abs(p - a) / a for p, a, _ in rows)
    rv_err = statistics.median(abs((rv if rv is not None else 0) - a) / a for _, a, rv in rows)
    assert model_err <= 0.20
    assert model_err < rv_err
