"""Which vehicles are meant, where identification numbers are misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.plans.common import inputs


def _plain(vin: str) -> Column:
    return F.nullif(F.upper(F.trim(vin)), F.lit(""))


def with_gaps(codes: DataFrame, column: str) -> DataFrame:
    """Each code once for each of its characters, as ``gapped``: the code with that character left out, and its place.

    Two codes of the same length share such a form exactly if they differ in that character alone.
    """
    return codes.withColumn("place", F.explode(F.sequence(F.lit(1), F.length(column)))).select(
        column, F.concat("place", F.lit(":"), F.length(column), F.lit(":"), F.expr(f"left({column}, place - 1)"),
                         F.expr(f"substring({column}, place + 1)")).alias("gapped"))


def vin_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reported vehicle number: known, misspelt by one character (with the right candidates) or unknown.

    Only numbers that the vehicle master lacks are looked up with a character left out, by an equi-join.
    A form with a gap has no more candidates than there are characters to fill it.
    """
    t = inputs(spark, source_dir)
    feeds = (t.fleet_auto, t.fleet_secondary, t.lease_orders, t.used_car_sales_secondary)
    parts = [feed.select(_plain("VIN").alias("VIN")).where("VIN IS NOT NULL").distinct() for feed in feeds]
    reported = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).distinct()
    known = t.vehicle_master.select(_plain("vehicleIdentificationNumber").alias("known")).where("known IS NOT NULL").distinct()
    found = reported.join(known, F.col("VIN") == F.col("known"), "left")
    unknown = found.where("known IS NULL").select("VIN")
    candidates = (with_gaps(unknown, "VIN").join(with_gaps(known, "known"), "gapped")
                  .groupBy("VIN").agg(F.sort_array(F.collect_set("known")).alias("candidates")))
    none = F.array().cast("array<string>")
    status = F.when(F.col("known").isNotNull(), "known").when(F.col("candidates").isNotNull(), "misspelt").otherwise("unknown")
    return found.join(candidates, "VIN", "left").select("VIN", status.alias("status"), F.coalesce("candidates", none).alias("candidates"))
