"""Jobs around the contract table's lookups: masters, histories, rates and the subsidiary dimension.

The ``enrich_*`` jobs apply one lookup to the automated fleet rows of a
period, keeping repeated rows, so each lookup can be checked on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.functions import columns as X
from fleetmart.operators import currency as fx
from fleetmart.operators import enrich as ops
from fleetmart.plans.common import AS_OF, PERIOD, fleet_period, inputs

KEYS = {"subsidiary": "CD_COMPANY", "contract": "CD_CONTRACT"}


def _fleet(spark: SparkSession, source_dir: str, period: dt.date, *cols: str):
    t = inputs(spark, source_dir)
    return t, fleet_period(t, period).select("CD_COMPANY", "CD_CONTRACT", *cols)


def enrich_contract(spark: SparkSession, source_dir: str, period: dt.date = PERIOD,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Fleet rows of ``period`` with contract-master facts (a row per master match)."""
    t, fleet = _fleet(spark, source_dir, period)
    return ops.enrich_contract(fleet, t.contract_master, as_of, **KEYS)


def enrich_vehicle(spark: SparkSession, source_dir: str, period: dt.date = PERIOD,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """Fleet rows with vehicle characteristics via the contract's vehicle code; VIN filled."""
    t, fleet = _fleet(spark, source_dir, period, "VIN")
    rows = ops.enrich_contract(fleet, t.contract_master, as_of, **KEYS)
    rows = ops.enrich_vehicle(rows, t.vehicle_master, subsidiary="CD_COMPANY", keep_model_code=False, spread_by="CD_CONTRACT")
    return rows.select("CD_COMPANY", "CD_CONTRACT", "VEHICLECODE", *ops.VEHICLE_FACT_COLUMNS, "VIN")


def battery_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean battery capacity and range per subsidiary and model code over current rows."""
    return ops.battery_averages(inputs(spark, source_dir).battery_specs)


def enrich_battery(spark: SparkSession, source_dir: str, period: dt.date = PERIOD,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """Fleet rows with battery averages via the vehicle's model code."""
    t, fleet = _fleet(spark, source_dir, period)
    rows = ops.enrich_contract(fleet, t.contract_master, as_of, **KEYS)
    rows = ops.enrich_vehicle(rows, t.vehicle_master, subsidiary="CD_COMPANY", spread_by="CD_CONTRACT")
    rows = ops.enrich_battery(rows, t.battery_specs, subsidiary="CD_COMPANY", spread_by="CD_CONTRACT")
    return rows.select("CD_COMPANY", "CD_CONTRACT", "BATTERY_CAPACITY_NOMINAL", "BATTERY_RANGE")


def latest_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each currency's rate at its newest validity date."""
    return fx.latest_rates(inputs(spark, source_dir).fx_rates)


def convert_amounts_to_eur(spark: SparkSession, source_dir: str,
                           period: dt.date = PERIOD) -> DataFrame:
    """Fleet amounts in euro at each currency's newest rate, defaulted rates flagged."""
    t, fleet = _fleet(spark, source_dir, period, "CD_CURRENCY", "AVG_PRICE_VEHICLE",
                      "AVG_PRICE_OPTIONAL", "RV_BASE_AMOUNT")
    rows = fx.enrich_rate(fleet, t.fx_rates, currency="CD_CURRENCY")
    return rows.select(
        "CD_COMPANY", "CD_CONTRACT", "CD_CURRENCY", "EXCHANGE_RATE", "RATE_DEFAULTED",
        fx.to_base("AVG_PRICE_VEHICLE", "CD_CURRENCY", "EXCHANGE_RATE").alias("PRICE_VEHICLE_AM_EUR"),
        fx.to_base("AVG_PRICE_OPTIONAL", "CD_CURRENCY", "EXCHANGE_RATE").alias("PRICE_OPTIONAL_AM_EUR"),
        fx.to_base("RV_BASE_AMOUNT", "CD_CURRENCY", "EXCHANGE_RATE").alias("RV_BASE_AM_EUR"))


def enrich_subsidiary(spark: SparkSession, source_dir: str, period: dt.date = PERIOD) -> DataFrame:
    """Fleet rows with hub, back-office system, country codes and a filled subsidiary name."""
    t, fleet = _fleet(spark, source_dir, period, "DESC_COMPANY")
    rows = ops.enrich_subsidiary(fleet.withColumnRenamed("DESC_COMPANY", "SUBSIDIARY_NAME"),
                                 t.subsidiaries, subsidiary="CD_COMPANY")
    return rows.select("CD_COMPANY", "CD_CONTRACT", *ops.SUBSIDIARY_FACT_COLUMNS, "SUBSIDIARY_NAME")


def mileage_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean recorded mileage per subsidiary, contract and vehicle."""
    return ops.mileage_averages(inputs(spark, source_dir).mileage_readings)


def enrich_mileage(spark: SparkSession, source_dir: str, period: dt.date = PERIOD,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """Fleet rows with mean mileage of (subsidiary, contract, the contract's vehicle code)."""
    t, fleet = _fleet(spark, source_dir, period)
    rows = ops.enrich_contract(fleet, t.contract_master, as_of, **KEYS)
    rows = ops.enrich_mileage(rows, t.mileage_readings, subsidiary="CD_COMPANY",
                              contract="CD_CONTRACT")
    return rows.select("CD_COMPANY", "CD_CONTRACT", "VEHICLECODE", "ACT_TOTAL_KM")


def latest_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest accounting row per contract."""
    return ops.latest_accounting(inputs(spark, source_dir).lease_accounting)


def enrich_acquisition(spark: SparkSession, source_dir: str, period: dt.date = PERIOD) -> DataFrame:
    """Fleet rows with investment and book value from the newest accounting cut-off."""
    t, fleet = _fleet(spark, source_dir, period)
    return ops.enrich_acquisition(fleet, t.lease_accounting, **KEYS)


def depreciation_by_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each contract's newest monthly depreciation, with the cut-off date that it was booked for."""
    return ops.latest_depreciation(inputs(spark, source_dir).lease_depreciation)


def enrich_depreciation(spark: SparkSession, source_dir: str, period: dt.date = PERIOD) -> DataFrame:
    """Fleet rows of ``period`` with their contract's newest monthly depreciation."""
    t = inputs(spark, source_dir)
    fleet = fleet_period(t, period).select("CD_COMPANY", "CD_CONTRACT")
    return ops.enrich_depreciation(fleet, t.lease_depreciation, **KEYS)


def overdue_status(spark: SparkSession, source_dir: str, period: dt.date = PERIOD,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """Overdue flag and days past due: supplied values kept, missing ones derived."""
    t, fleet = _fleet(spark, source_dir, period, "CD_DAY_RETURN", "ISOVERDUE", "AVG_OVERDUE_DAYS")
    return fleet.select(
        "CD_COMPANY", "CD_CONTRACT", "CD_DAY_RETURN",
        X.overdue_flag("ISOVERDUE", "CD_DAY_RETURN", as_of).alias("OVERDUE_FLAG"),
        X.overdue_days("AVG_OVERDUE_DAYS", "CD_DAY_RETURN", as_of).alias("OVERDUE_DAYS_CURRENT"))


def _duplicates(df: DataFrame, master: str, code: str) -> DataFrame:
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (per_row.groupBy("subsidiaryCode", F.col(code).alias("code"))
            .agg(F.sum("__copies").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("copies") >= 2)
            .select(F.lit(master).alias("master"), "subsidiaryCode", "code", "copies",
                    "distinct_versions"))


def duplicate_master_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master keys held by two or more rows, with their copies and distinct versions."""
    t = inputs(spark, source_dir)
    return (_duplicates(t.contract_master, "contract", "contractCode")
            .unionByName(_duplicates(t.vehicle_master, "vehicle", "vehicleCode")))


def vehicle_master_gaps(spark: SparkSession, source_dir: str, period: dt.date = PERIOD) -> DataFrame:
    """Per subsidiary, fleet rows the contract master or the vehicle master cannot enrich.

    Master coverage is reduced to one row per contract key first, so a base
    row counts at most once however many master rows match it.
    """
    t, fleet = _fleet(spark, source_dir, period)
    vehicles = t.vehicle_master.select(F.col("subsidiaryCode").alias("__vs"),
                                       F.col("vehicleCode").alias("__vc"),
                                       F.lit(1).alias("__found")).distinct()
    cover = (t.contract_master.select("subsidiaryCode", "contractCode", "vehicleCode")
             .join(vehicles, (F.col("subsidiaryCode") == F.col("__vs"))
                   & (F.col("vehicleCode") == F.col("__vc")), "left")
             .groupBy(F.col("subsidiaryCode").alias("__s"), F.col("contractCode").alias("__c"))
             .agg(F.max(F.coalesce("__found", F.lit(0))).alias("__has_vehicle")))
    rows = fleet.join(cover, (F.col("CD_COMPANY") == F.col("__s")) & (F.col("CD_CONTRACT") == F.col("__c")),
                      "left")
    return rows.groupBy("CD_COMPANY").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("__has_vehicle").isNull(), 1)).alias("no_contract"),
        F.count(F.when(F.col("__has_vehicle") == 0, 1)).alias("no_vehicle"))


def missing_exchange_rates(spark: SparkSession, source_dir: str, period: dt.date = PERIOD) -> DataFrame:
    """Feed currencies without a usable euro rate (they would default to 1), with row counts."""
    t = inputs(spark, source_dir)
    used = (fleet_period(t, period).select("CD_CURRENCY")
            .unionByName(t.fleet_manual.select("CD_CURRENCY"))
            .unionByName(t.lease_orders.select("CD_CURRENCY"))
            .unionByName(t.used_car_sales.select("CD_CURRENCY"))
            .groupBy("CD_CURRENCY").agg(F.count(F.lit(1)).alias("rows")))
    rates = fx.latest_rates(t.fx_rates).select(F.col("CURRENCYCODE").alias("__ccy"), "AVGRATE")
    joined = used.join(rates, F.col("CD_CURRENCY") == F.col("__ccy"), "left")
    unusable = F.col("AVGRATE").isNull() | (F.col("AVGRATE") == 0)
    not_base = F.col("CD_CURRENCY").isNull() | (F.col("CD_CURRENCY") != fx.BASE_CURRENCY)
    return joined.where(unusable & not_base).select("CD_CURRENCY", "rows")
