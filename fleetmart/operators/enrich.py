"""Enrichment of contract rows from masters, histories and the subsidiary dimension.

Each ``enrich_*`` operator is a left lookup (see :func:`lookup`): the looked-up
value replaces the row's value, NULL on a miss, except VIN and subsidiary name
which are only filled when missing. History tables are first reduced to one
row per key (an average, or the newest row), so they never multiply rows;
repeated master keys do, as a plain left join does.

For the full contract table :func:`contract_facts` folds every per-contract
lookup into one narrow table keyed by (subsidiary, contract), so the wide
contract rows are shuffled once instead of once per lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions import columns as X
from fleetmart.operators.relational import current_rows, latest_per_key, lookup

SUB, CONTRACT, VEHICLE = "SUBSIDIARY_CODE", "CONTRACT_NUMBER", "VEHICLECODE"
MODEL_CODE = "MODEL_CODE"

# Contract-master facts attached by (subsidiary, contract): target <- master column.
CONTRACT_FACT_COLUMNS = {
    "VEHICLECODE": "vehicleCode",
    "ACT_RETURN_DATE": "contractDateTermination",
    "EARLY_OVERDUE_DAYS_ACTUAL": "contractDurationExtension",
    "CONTRACTUAL_KM_INITIAL": "contractMileageInitialyEstimated",
    "CONTRACTUAL_KM_UPDATED": "contractMileageReestimated",
    "CONTRACT_DURATION_INITIAL": "contractDurationInitialyEstimated",
    "CONTRACT_DURATION_UPDATED": "contractDurationReestimated",
}

# Vehicle-master characteristics attached by (subsidiary, vehicle code).
VEHICLE_FACT_COLUMNS = {
    "MODEL_VERSION": "vehCharModelVersion",
    "MODEL_YEAR": "vehCharModelYear",
    "TARE_WEIGHT": "vehCharWeightNet",
    "GROSS_WEIGHT": "vehCharWeightMax",
    "FUEL_CONSUMPTION": "vehCharConsumption",
    "ELECTRICITY_CONSUMPTION": "vehCharPowerKW",
    "GEARS_NUMBER": "vehCharGearNb",
}

# Subsidiary-dimension columns attached by subsidiary code.
SUBSIDIARY_FACT_COLUMNS = {
    "HUB_NAME": "HUBCODE",
    "BACK_OFFICE_SYSTEM": "BOSSYSTEM",
    "COUNTRY_CODE": "COUNTRYCODE",
    "COUNTRY_CODE_ISO": "ISO_COUNTRY_CODE",
}


def _contract_columns(as_of: dt.date) -> dict:
    cols = dict(CONTRACT_FACT_COLUMNS)
    cols["INIT_DURATION"] = X.duration_months("contractDurationInitialyEstimated")
    cols["ACT_TOTAL_DURATION_AT_RETURN"] = X.days_since("contractDateTermination", as_of)
    return cols


def enrich_contract(df: DataFrame, contracts: DataFrame, as_of: dt.date,
                    subsidiary: str = SUB, contract: str = CONTRACT) -> DataFrame:
    """Attach contract-master facts on (subsidiary, contract)."""
    return lookup(df, contracts, {subsidiary: "subsidiaryCode", contract: "contractCode"},
                  _contract_columns(as_of))


def enrich_vehicle(df: DataFrame, vehicles: DataFrame, subsidiary: str = SUB,
                   vehicle: str = VEHICLE, keep_model_code: bool = True, spread_by: str | None = None) -> DataFrame:
    """Attach vehicle characteristics on (subsidiary, vehicle code) and fill a missing VIN.

    The model code is carried as ``MODEL_CODE`` for :func:`enrich_battery`. ``spread_by``
    names a column that deals out rows without a vehicle code, such as the contract.
    """
    cols = dict(VEHICLE_FACT_COLUMNS)
    cols["VIN"] = "vehicleIdentificationNumber"
    if keep_model_code:
        cols[MODEL_CODE] = "vehCharJatoCode"
    fill = ["VIN"] if "VIN" in df.columns else []
    return lookup(df, vehicles, {subsidiary: "subsidiaryCode", vehicle: "vehicleCode"}, cols,
                  fill=fill, spread_by=spread_by)


def battery_averages(specs: DataFrame) -> DataFrame:
    """Mean capacity and range per (subsidiary, model code) over current rows; NULLs ignored."""
    return (current_rows(specs, "dataHeader_current")
            .groupBy("dataHeader_subsidiaryCode", "jatocode")
            .agg(F.avg("vehiclebatterycapacity").alias("BATTERY_CAPACITY_NOMINAL"),
                 F.avg("vehicleelectricrange").alias("BATTERY_RANGE")))


def enrich_battery(df: DataFrame, specs: DataFrame, subsidiary: str = SUB,
                   model_code: str = MODEL_CODE, drop_code: bool = True, spread_by: str | None = None) -> DataFrame:
    """Attach battery averages on (subsidiary, model code); then drop the model code.

    The averages have one row per (subsidiary, model code), a catalogue-sized table.
    ``spread_by`` names a column that deals out rows without a model code.
    """
    out = lookup(df, battery_averages(specs),
                 {subsidiary: "dataHeader_subsidiaryCode", model_code: "jatocode"},
                 {"BATTERY_CAPACITY_NOMINAL": "BATTERY_CAPACITY_NOMINAL",
                  "BATTERY_RANGE": "BATTERY_RANGE"}, spread_by=spread_by)
    return out.drop(model_code) if drop_code else out


def mileage_averages(deliveries: DataFrame) -> DataFrame:
    """Mean (not latest) recorded mileage per (subsidiary, contract, vehicle)."""
    return (deliveries.groupBy("subsidiaryCode", "vehicleDelivery_contractCode",
                               "vehicleDelivery_vehicleCode")
            .agg(F.avg("vehicleDelivery_vehicleMileageCurrent").alias("ACT_TOTAL_KM")))


def enrich_mileage(df: DataFrame, deliveries: DataFrame, subsidiary: str = SUB,
                   contract: str = CONTRACT, vehicle: str = VEHICLE) -> DataFrame:
    """Attach ``ACT_TOTAL_KM`` on (subsidiary, contract, vehicle code)."""
    return lookup(df, mileage_averages(deliveries),
                  {subsidiary: "subsidiaryCode", contract: "vehicleDelivery_contractCode",
                   vehicle: "vehicleDelivery_vehicleCode"},
                  {"ACT_TOTAL_KM": "ACT_TOTAL_KM"})


def latest_accounting(accounting: DataFrame) -> DataFrame:
    """Newest accounting row per contract: greatest cut-off (NULLs lowest), ties by greater values."""
    cols = ["subsidiaryCode", "contractCode", "cutOffDate", "acquisitionCostAmount",
            "netBookValueAmount"]
    return latest_per_key(accounting.select(*cols), ["subsidiaryCode", "contractCode"],
                          "cutOffDate", ["acquisitionCostAmount", "netBookValueAmount"])


def enrich_acquisition(df: DataFrame, accounting: DataFrame, subsidiary: str = SUB,
                       contract: str = CONTRACT) -> DataFrame:
    """Attach investment and book value from each contract's newest accounting row."""
    return lookup(df, latest_accounting(accounting),
                  {subsidiary: "subsidiaryCode", contract: "contractCode"},
                  {"INVESTMENT_AM_LOC": "acquisitionCostAmount",
                   "ACT_BOOK_VALUE_LOC": "netBookValueAmount"})


def latest_depreciation(operations: DataFrame) -> DataFrame:
    """Newest depreciation row per contract (greatest cut-off, ties by greater amount)."""
    cols = ["subsidiaryCode", "contractCode", "cutOffDate", "monthlyDepreciationAmount"]
    return latest_per_key(operations.select(*cols), ["subsidiaryCode", "contractCode"],
                          "cutOffDate", ["monthlyDepreciationAmount"])


def enrich_depreciation(df: DataFrame, operations: DataFrame, subsidiary: str = SUB,
                        contract: str = CONTRACT) -> DataFrame:
    """Attach monthly depreciation from each contract's newest cut-off."""
    return lookup(df, latest_depreciation(operations),
                  {subsidiary: "subsidiaryCode", contract: "contractCode"},
                  {"MONTHLY_DEPRECIATION_AM_LOC": "monthlyDepreciationAmount"})


def enrich_subsidiary(df: DataFrame, subsidiaries: DataFrame, subsidiary: str = SUB) -> DataFrame:
    """Attach hub, back-office system and country codes; fill a missing subsidiary name.

    The dimension has one row per subsidiary; it is broadcast once its size
    is proven small.
    """
    cols = dict(SUBSIDIARY_FACT_COLUMNS)
    cols["SUBSIDIARY_NAME"] = X.normalize_name("COMPANYNAME")
    fill = ["SUBSIDIARY_NAME"] if "SUBSIDIARY_NAME" in df.columns else []
    return lookup(df, subsidiaries, {subsidiary: "subsidiaryCode"}, cols, fill=fill)


def contract_facts(contracts: DataFrame, vehicles: DataFrame, specs: DataFrame | None,
                   deliveries: DataFrame | None, accounting: DataFrame | None,
                   depreciation: DataFrame | None, as_of: dt.date) -> DataFrame:
    """Every per-contract lookup of the contract table in one narrow table.

    Keyed by ``__sub`` / ``__contract``. It holds, per contract-master row, the
    contract facts, the vehicle facts of its vehicle code (``__VIN`` is the
    master VIN), battery averages of the vehicle's model code and the mean
    mileage of (subsidiary, contract, vehicle code); full-outer joined with the
    newest accounting and depreciation rows, which exist per contract even
    without a master row. Repeated master keys give several rows, exactly as
    the step-by-step lookups would multiply a contract row.
    """
    c = contracts.select(F.col("subsidiaryCode").alias("__sub"),
                         F.col("contractCode").alias("__contract"),
                         *[v.alias(k) if not isinstance(v, str) else F.col(v).alias(k)
                           for k, v in _contract_columns(as_of).items()])
    vcols = dict(VEHICLE_FACT_COLUMNS)
    vcols["__VIN"] = "vehicleIdentificationNumber"
    vcols[MODEL_CODE] = "vehCharJatoCode"
    c = lookup(c, vehicles, {"__sub": "subsidiaryCode", VEHICLE: "vehicleCode"}, vcols)
    if specs is not None:
        c = enrich_battery(c, specs, subsidiary="__sub")
    else:
        c = c.drop(MODEL_CODE).withColumns({"BATTERY_CAPACITY_NOMINAL": F.lit(None).cast("double"),
                                            "BATTERY_RANGE": F.lit(None).cast("double")})
    if deliveries is not None:
        c = enrich_mileage(c, deliveries, subsidiary="__sub", contract="__contract")
    else:
        c = c.withColumn("ACT_TOTAL_KM", F.lit(None).cast("double"))

    money = None
    if accounting is not None:
        money = latest_accounting(accounting).select(
            F.col("subsidiaryCode").alias("__sub"), F.col("contractCode").alias("__contract"),
            F.col("acquisitionCostAmount").alias("INVESTMENT_AM_LOC"),
            F.col("netBookValueAmount").alias("ACT_BOOK_VALUE_LOC"))
    if depreciation is not None:
        dep = latest_depreciation(depreciation).select(
            F.col("subsidiaryCode").alias("__sub"), F.col("contractCode").alias("__contract"),
            F.col("monthlyDepreciationAmount").alias("MONTHLY_DEPRECIATION_AM_LOC"))
        money = dep if money is None else money.join(dep, ["__sub", "__contract"], "full")
    if money is None:
        return c
    return c.join(money, ["__sub", "__contract"], "full")
