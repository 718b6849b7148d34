"""Approximate fleet statistics computed in one pass with mergeable sketches.

* Distinct vehicles use HyperLogLog++ (``approx_count_distinct``): a few
  kilobytes of state per group whatever the number of VINs.
* Return-mileage quantiles use Spark's quantile summaries
  (``percentile_approx``) with a rank error of ``1 / accuracy``.
* Heavy-hitter models use a partial (map-side) count per model, so the
  shuffle carries one entry per model and task; models above the reporting
  threshold are kept.
* Vehicles that two months share come from theta sketches, which can be
  intersected and subtracted. They are stored for each month, so a new month
  reads no older rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.plans.common import PERIOD, fleet_period, inputs
from fleetmart.session import table_path
from fleetmart.sources.sinks import refresh_partitions

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A theta sketch keeps up to 2 to this power hashes (256 kB): a standard error of about 0.6% of both months' vehicles.
THETA_SIZE = 15


def approx_distinct_vehicles(spark: SparkSession, source_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct VINs ever reported per subsidiary."""
    t = inputs(spark, source_dir)
    return (t.fleet_auto.where(F.col("VIN").isNotNull())
            .groupBy("CD_COMPANY")
            .agg(F.approx_count_distinct("VIN", rsd).cast("double").alias("approx_vehicles")))


def approx_return_km_quantiles(spark: SparkSession, source_dir: str,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of mileage at return per make."""
    t = inputs(spark, source_dir)
    rows = t.used_car_sales.distinct().where(F.col("REAL_RETURN_KM").isNotNull())
    q = F.percentile_approx("REAL_RETURN_KM", [0.5, 0.9], accuracy)
    return (rows.groupBy("DESC_MAKE")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("DESC_MAKE", "n", F.col("__q")[0].cast("bigint").alias("p50_km"),
                    F.col("__q")[1].cast("bigint").alias("p90_km")))


def approx_top_models(spark: SparkSession, source_dir: str, period: dt.date = PERIOD,
                      report_share: float = 0.0075) -> DataFrame:
    """Generic models holding more than ``report_share`` of the fleet rows of ``period``.

    Counts are partial-aggregated per task before the shuffle; the share test
    compares each model's count with the total, a scalar subquery over the
    per-model counts (one row per model).
    """
    t = inputs(spark, source_dir)
    counts = (fleet_period(t, period).groupBy(F.col("DESC_GENERIC_MODEL").alias("model"))
              .agg(F.count(F.lit(1)).alias("__n")))
    total = counts.agg(F.sum("__n")).scalar()
    return (counts.where(F.col("model").isNotNull() & (F.col("__n") > F.lit(report_share) * total))
            .select("model", F.col("__n").cast("double").alias("approx_rows")))


def store_month_sketches(rows: DataFrame, path: str) -> None:
    """Store a sketch of the vehicles of each subsidiary and month in ``rows``; other months stay as they are."""
    sketches = (rows.where("VIN IS NOT NULL AND DATE_FROM IS NOT NULL").groupBy("CD_COMPANY", F.col("DATE_FROM").alias("month"))
                .agg(F.theta_sketch_agg("VIN", THETA_SIZE).alias("vehicles")))
    refresh_partitions(sketches, path, ["month"])


def overlap_of_months(sketches: DataFrame) -> DataFrame:
    """For each subsidiary and two of its months, about how many vehicles are in both or only in one."""
    earlier, later = (sketches.select("CD_COMPANY", F.col("month").cast("date").alias(f"{name}_month"), F.col("vehicles").alias(name))
                      for name in ("earlier", "later"))

    def vehicles(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return earlier.join(later, "CD_COMPANY").where("earlier_month < later_month").select(
        "CD_COMPANY", "earlier_month", "later_month", vehicles(F.theta_intersection("earlier", "later")).alias("in_both"),
        vehicles(F.theta_difference("earlier", "later")).alias("only_earlier"),
        vehicles(F.theta_difference("later", "earlier")).alias("only_later"))


def fleet_overlap_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roughly how many vehicles any two monthly reports of a subsidiary share, from sketches stored month by month."""
    fleet = inputs(spark, source_dir).fleet_auto
    path = table_path(spark, "vehicle_sketches", source_dir)
    for month, in fleet.select("DATE_FROM").dropna().distinct().sort("DATE_FROM").collect():  # a handful of months
        store_month_sketches(fleet.where(F.col("DATE_FROM") == F.lit(month)), path)
    return overlap_of_months(spark.read.parquet(path))
