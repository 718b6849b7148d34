"""How long leases run, what cars keep of their price, and which odometer readings cannot be right."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmart.plans.common import AS_OF, inputs


def lease_survival(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of leases that still run after each number of months, per product family.

    A running lease counts up to ``as_of`` only: it is known to last that long, not when it ends
    (the Kaplan-Meier estimate). A month has 30 days.
    """
    today = F.lit(as_of)
    leases = inputs(spark, source_dir).contract_master.select(
        "subsidiaryCode", "contractCode", "productFamilyCode", F.col("contractRealStartDate").alias("start"),
        F.col("contractDateTermination").alias("end")).where(F.col("start") <= today).distinct()
    has_ended = F.coalesce(F.col("end") <= today, F.lit(False))
    days = F.datediff(F.when(has_ended, F.col("end")).otherwise(today), "start")
    # One row per family and month from here on.
    by_month = (leases.select("productFamilyCode", days.alias("days"), has_ended.cast("long").alias("ended")).where("days >= 0")
                .groupBy("productFamilyCode", F.floor(F.col("days") / 30).cast("int").alias("months"))
                .agg(F.count("*").alias("leases"), F.sum("ended").alias("ended")))
    family = Window.partitionBy("productFamilyCode")
    at_risk = by_month.withColumn("at_risk", F.sum("leases").over(family.orderBy(F.desc("months")))).where("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(family.orderBy("months"))
    return at_risk.select("productFamilyCode", "months", "at_risk", "ended", survival.alias("survival"))


def never_rising(values: list[float], weights: list[float]) -> list[float]:
    """The curve closest to ``values`` by weighted squares among those that never rise."""
    levels: list[list[float]] = []  # sum, weight and number of values at each level
    for value, weight in zip(values, weights):
        levels.append([value * weight, weight, 1])
        while len(levels) > 1 and levels[-2][0] * levels[-1][1] < levels[-1][0] * levels[-2][1]:
            last = levels.pop()
            levels[-1] = [a + b for a, b in zip(levels[-1], last)]
    return [total / weight for total, weight, many in levels for _ in range(int(many))]


def residual_value_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of its list price that a sold car brought at each age, per make and fuel type, and as a curve that never rises."""
    sales = inputs(spark, source_dir).used_car_sales.where(
        "CAR_SOLD_Y_N = 'Y' AND AGE_VEHICLE IS NOT NULL AND USED_CAR_SALE_AMOUNT IS NOT NULL AND AVG_PRICE_VEHICLE > 0")
    kind = ["DESC_MAKE", "DESC_FUELTYPE"]
    ages = (sales.drop("DATE_REFRESH").distinct().groupBy(*kind, "AGE_VEHICLE")
            .agg(F.count("*").alias("cars"), F.avg(F.col("USED_CAR_SALE_AMOUNT") / F.col("AVG_PRICE_VEHICLE")).alias("mean_ratio")))

    def fit(curve: pd.DataFrame) -> pd.DataFrame:
        curve = curve.sort_values("AGE_VEHICLE")
        return curve.assign(residual_value=never_rising(curve["mean_ratio"].tolist(), curve["cars"].tolist()))

    # A group has one row for each age, however many cars were sold.
    return ages.groupBy(*kind).applyInPandas(
        fit, "DESC_MAKE string, DESC_FUELTYPE string, AGE_VEHICLE long, cars long, mean_ratio double, residual_value double")


def outside_longest_rise(values: list[int]) -> list[bool]:
    """Marks as few ``values`` as possible so that the others never fall."""
    ends: list[int] = []  # the least last value of a rise of each length, and where it is
    places: list[int] = []
    before: list[int] = []
    for place, value in enumerate(values):
        length = bisect_right(ends, value)
        before.append(places[length - 1] if length else -1)
        ends[length:length + 1], places[length:length + 1] = [value], [place]
    marked, place = [True] * len(values), places[-1] if places else -1
    while place >= 0:
        marked[place], place = False, before[place]
    return marked


def odometer_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every odometer reading, marked wrong if it is among the fewest that must go so that a vehicle's mileage never falls.

    A vehicle's readings are cut wherever none before exceeds any after. The stretches between cuts
    don't affect each other, and most are a single reading, which is right.
    """
    vehicle = ["subsidiaryCode", "vehicleCode"]
    readings = inputs(spark, source_dir).mileage_readings.select(
        "subsidiaryCode", F.col("vehicleDelivery_vehicleCode").alias("vehicleCode"), "deliveryDate",
        F.col("vehicleDelivery_vehicleMileageCurrent").alias("km")).dropna().distinct()
    by_date = Window.partitionBy(*vehicle).orderBy("deliveryDate", "km")
    from_last = Window.partitionBy(*vehicle).orderBy(F.desc("deliveryDate"), F.desc("km"))
    most_before = F.max("km").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    least_after = F.min("km").over(from_last.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cut = readings.withColumn("least_after", least_after).withColumn(
        "cut", F.coalesce(most_before <= F.col("least_after"), F.lit(True)))
    stretches = cut.select(*vehicle, "deliveryDate", "km", F.sum(F.col("cut").cast("long")).over(by_date).alias("stretch"),
                           (F.col("cut") & F.lead("cut", 1, True).over(by_date)).alias("alone"))

    def mark(stretch: pa.Table) -> pa.Table:
        stretch = stretch.sort_by([("deliveryDate", "ascending"), ("km", "ascending")]).drop_columns(["stretch", "alone"])
        return stretch.append_column("wrong", pa.array(outside_longest_rise(stretch.column("km").to_pylist())))

    marked = stretches.where("NOT alone").groupBy(*vehicle, "stretch").applyInArrow(
        mark, "subsidiaryCode string, vehicleCode string, deliveryDate date, km long, wrong boolean")
    right = stretches.where("alone").select(*vehicle, "deliveryDate", "km", F.lit(False).alias("wrong"))
    return marked.unionByName(right).withColumn(
        "wrong_readings", F.sum(F.col("wrong").cast("long")).over(Window.partitionBy(*vehicle)))
