"""Declared schemas of the input tables.

Every feed is read with its declared schema rather than an inferred one, so a
file that drifts (a renamed or retyped column) surfaces as nulls or an error at
the scan instead of silently changing the contract table. All columns are
nullable. Timestamps without a zone are ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Automated monthly fleet report: one row per running contract and period.
FLEET_AUTO = """
ACCOUNT_NAME STRING, BODYGROUP_LOCAL STRING, BODY_GROUP STRING, BUY_BACK STRING,
CD_COMPANY STRING, CD_CONTRACT STRING, CD_CURRENCY STRING, CD_PLATE STRING, COLOR STRING,
CONTRACT_STATUS_LOCAL STRING, CONTRACT_TYPE_LOCAL STRING, DESC_COMPANY STRING,
DESC_COUNTRY STRING, DESC_FUELTYPE STRING, DESC_GENERIC_MODEL STRING, DESC_MAKE STRING,
DESC_MAKETSECTOR STRING, DESC_MODDESCRIPTION STRING, DESC_VEHICLETYPE STRING,
FUEL_LOCAL STRING, FUEL_PREDICTED STRING, FUNDED_FLEET STRING, GEAR_BOX STRING,
GEAR_BOX_LOCAL STRING, HOLDING_CONTRACT_STATUS STRING, HOLDING_CONTRACT_TYPE STRING,
HOLDING_CUSTOMERPROFILE STRING, INSCOPE STRING, ISOVERDUE STRING, KEY_CONTRACT STRING,
LEASE_BACK STRING, MIGRATED STRING, MODEL_LOCAL STRING, THA_NORMALIZED_NAME STRING,
VEHICLETYPE_LOCAL STRING, VEH_STATUS_CD STRING, VEH_STATUS_DESC STRING, VIN STRING,
AVG_OVERDUE_DAYS BIGINT, CC BIGINT, CD_DOORS_NUMBER BIGINT, CONTRACTUAL_KM BIGINT,
CONTRACT_DURATION BIGINT, DIN BIGINT, SEATNB BIGINT, START_KM BIGINT,
AVG_DISCOUNT_PRICE DOUBLE, AVG_PRICE_OPTIONAL DOUBLE, AVG_PRICE_VEHICLE DOUBLE,
CO2_EMISSIONS DOUBLE, NETBOOKVALUEAMOUNT DOUBLE, RV_BASE_AMOUNT DOUBLE, VAT DOUBLE,
CD_DAY_RETURN DATE, CD_DAY_START DATE, DATE_FROM DATE, DATE_INS TIMESTAMP_NTZ,
DATE_REFRESH DATE, ORDERING_DATE DATE
"""

# Manually submitted fleet files; CAMPAIGN numbers a submission.
FLEET_MANUAL = """
ACCOUNT_NAME STRING, BODY_GROUP STRING, BUY_BACK STRING, CD_COMPANY STRING,
CD_CONTRACT STRING, CD_CURRENCY STRING, CD_PLATE STRING, COLOR STRING, DESC_COMPANY STRING,
DESC_COUNTRY STRING, DESC_FUELTYPE STRING, DESC_GENERIC_MODEL STRING, DESC_MAKE STRING,
DESC_MAKETSECTOR STRING, DESC_MODDESCRIPTION STRING, DESC_VEHICLETYPE STRING,
GEAR_BOX STRING, HOLDING_CONTRACT_STATUS STRING, HOLDING_CONTRACT_TYPE STRING,
ISOVERDUE STRING, LEASE_BACK STRING, THA_NORMALIZED_NAME STRING,
AVG_OVERDUE_DAYS BIGINT, CAMPAIGN BIGINT, CC BIGINT, CD_DOORS_NUMBER BIGINT,
CONTRACTUAL_KM BIGINT, CONTRACT_DURATION BIGINT, DIN BIGINT, SEATNB BIGINT, START_KM BIGINT,
AVG_DISCOUNT_PRICE DOUBLE, AVG_PRICE_OPTIONAL DOUBLE, AVG_PRICE_VEHICLE DOUBLE,
CO2_EMISSIONS DOUBLE, RV_BASE_AMOUNT DOUBLE, UCS_RESULT DOUBLE, VAT DOUBLE,
CD_DAY_RETURN DATE, CD_DAY_START DATE, DATE_REFRESH DATE, DATE_SNAPSHOT DATE
"""

# Second fleet feed with book values in local currency and euro.
FLEET_SECONDARY = """
BODYGROUP_LOCAL STRING, BODY_GROUP STRING, BUY_BACK STRING, CD_COMPANY STRING,
CD_CONTRACT STRING, CD_CURRENCY STRING, CD_PLATE STRING, COLOR STRING,
CONTRACT_STATUS_LOCAL STRING, CONTRACT_TYPE_LOCAL STRING, DESC_COUNTRY STRING,
DESC_FUELTYPE STRING, DESC_GENERIC_MODEL STRING, DESC_MAKE STRING, DESC_MAKETSECTOR STRING,
DESC_MODDESCRIPTION STRING, DESC_VEHICLETYPE STRING, FUEL_LOCAL STRING, GEAR_BOX STRING,
GEAR_BOX_LOCAL STRING, HOLDING_CONTRACT_STATUS STRING, HOLDING_CONTRACT_TYPE STRING,
HOLDING_CUSTOMERPROFILE STRING, INSCOPE STRING, ISOVERDUE STRING, KEY_CONTRACT STRING,
LEASE_BACK STRING, MIGRATED STRING, MODEL_LOCAL STRING, THA_NORMALIZED_NAME STRING,
VEHICLETYPE_LOCAL STRING, VEH_STATUS_CD STRING, VEH_STATUS_DESC STRING, VIN STRING,
AVG_OVERDUE_DAYS BIGINT, CC BIGINT, CD_DOORS_NUMBER BIGINT, CONTRACTUAL_KM BIGINT,
CONTRACT_DURATION BIGINT, DIN BIGINT, SEATNB BIGINT, START_KM BIGINT,
AVG_DISCOUNT_PRICE DOUBLE, AVG_PRICE_OPTIONAL DOUBLE, AVG_PRICE_VEHICLE DOUBLE,
BOOK_VALUE DOUBLE, BOOK_VALUE_EURO DOUBLE, CO2_EMISSIONS DOUBLE, RV_BASE_AMOUNT DOUBLE,
CD_DAY_RETURN DATE, CD_DAY_START DATE, DATE_FROM DATE, DATE_REFRESH DATE,
LAST_KNOWN_MILEAGE_DATE DATE, ORDER_DATE DATE
"""

# Contracts ordered but not yet started.
LEASE_ORDERS = """
BODYGROUP_LOCAL STRING, BUY_BACK STRING, CD_COMPANY STRING, CD_CONTRACT STRING,
CD_CURRENCY STRING, CD_PLATE STRING, COLOR STRING, CONTRACT_STATUS_LOCAL STRING,
CONTRACT_TYPE_LOCAL STRING, CUSTOMER_NAME STRING, DESC_BODYGROUP STRING, DESC_COMPANY STRING,
DESC_COUNTRY STRING, DESC_FUELTYPE STRING, DESC_GEARBOX STRING, DESC_GENERIC_MODEL STRING,
DESC_MAKE STRING, DESC_MODDESCRIPTION STRING, DESC_VEHICLETYPE STRING, FUEL_LOCAL STRING,
GEAR_BOX_LOCAL STRING, HOLDING_CONTRACT_STATUS STRING, HOLDING_CONTRACT_TYPE STRING,
HOLDING_CUSTOMERPROFILE STRING, ISOVERDUE STRING, KEY_CONTRACT STRING, LEASE_BACK STRING,
MARKET_SECTOR STRING, MODEL_LOCAL STRING, VEHICLETYPE_LOCAL STRING, VEH_STATUS_CD STRING,
VIN STRING, CC BIGINT, CD_DOORS_NUMBER BIGINT, CONTRACTUAL_KM BIGINT,
CONTRACT_DURATION BIGINT, DIN BIGINT, SEATNB BIGINT, START_KM BIGINT,
AVG_DISCOUNT_PRICE DOUBLE, AVG_PRICE_OPTIONAL DOUBLE, AVG_PRICE_VEHICLE DOUBLE,
CO2_EMISSIONS DOUBLE, VAT DOUBLE, residualValueAmount DOUBLE, CD_DAY_RETURN DATE,
CD_DAY_START DATE, CONTRACTDATEORDERING DATE, DATE_INS TIMESTAMP_NTZ
"""

# Ended contracts whose vehicle was returned, as reported by remarketing.
USED_CAR_SALES = """
ACCOUNTNAME_NVA STRING, BODYGROUP_LOCAL STRING, BUY_BACK STRING, CAR_SOLD_Y_N STRING,
CD_COMPANY STRING, CD_CONTRACT STRING, CD_CURRENCY STRING, CD_PLATE STRING, COLOR STRING,
CONTRACT_STATUS_LOCAL STRING, CONTRACT_TYPE_LOCAL STRING, CUSTOMER_ID STRING,
DESC_BODYGROUP STRING, DESC_COMPANY STRING, DESC_COUNTRY STRING, DESC_FUELTYPE STRING,
DESC_GEARBOX STRING, DESC_GENERIC_MODEL STRING, DESC_MAKE STRING, DESC_MODDESCRIPTION STRING,
DESC_VEHICLETYPE STRING, ERROR_MSG STRING, EXCLUDE_FOR_ANALYSIS STRING, FUEL_LOCAL STRING,
GEARBOX_LOCAL STRING, HOLDING_CONTRACT_STATUS STRING, HOLDING_CONTRACT_TYPE STRING,
HOLDING_CUSTOMERPROFILE STRING, INCLUDED_IN_PALBS STRING, INSCOPE STRING,
KEY_CONTRACT STRING, LEASE_BACK STRING, MARKET_SECTOR STRING, MODEL_LOCAL STRING,
NEW_BODYGROUP STRING, NEW_GEARBOX STRING, SALE_CHANNEL STRING, SALE_CHANNEL_LOCAL STRING,
SOURCE_SYS STRING, TERMINATION_REASON STRING, UPLIFT_PALBS_ACCOUNT STRING,
VEHICLETYPE_LOCAL STRING, VEHICLE_TYPE_PALBS STRING, VEH_STATUS STRING, VEH_STATUS_CD STRING,
AGE_VEHICLE BIGINT, CC BIGINT, CD_DOORS_NUMBER BIGINT, CONTRACTUAL_KM BIGINT,
CONTRACT_DURATION BIGINT, DIN BIGINT, MODEL_AGE BIGINT, REAL_RETURN_KM BIGINT,
ROUND_AGE_SALES BIGINT, SEATNB BIGINT, START_KM BIGINT, STOCK_DAYS BIGINT,
AVG_DISCOUNT_PRICE DOUBLE, AVG_PRICE_OPTIONAL DOUBLE, AVG_PRICE_VEHICLE DOUBLE,
CO2_EMISSIONS DOUBLE, CUSTOMER_DISPUTES DOUBLE, DELIVERY_COLLECTION_COSTS DOUBLE,
EARLY_TERMINATION_INCOME DOUBLE, EXCESS_MILEAGE_CHARGE DOUBLE,
EXCESS_MILEAGE_CHARGE_MAINT DOUBLE, GROUP_PROCCEDS DOUBLE, LP_OPTIONS DOUBLE,
MARKETING_OTHER_SALE_COSTS DOUBLE, NET_BOOK_VALUE DOUBLE, NET_GUIDE_BOOK_VALUE DOUBLE,
PER_UCS DOUBLE, PROFIT_SHARE DOUBLE, RECONDITIONING_INCOME_BILLED DOUBLE,
REFURBISHMENT_COST DOUBLE, RESIDUALVALUEWITHOUTVAT DOUBLE, RV_BASE_AMOUNT DOUBLE,
RV_UCS_PCT DOUBLE, RV_UCS_PCT2 DOUBLE, TOTAL_SALE_PRICE DOUBLE, UCS_PERFORMANCE DOUBLE,
UCS_RESULT DOUBLE, UPLIFT DOUBLE, UPLIFT_AMOUNT DOUBLE, USED_CAR_SALE_AMOUNT DOUBLE,
VAT DOUBLE, VEHICLE_INVENTORY_PROVISION DOUBLE, CONTRACT_RETURN_DATE DATE,
CONTRACT_START_DATE DATE, DATE_REFRESH DATE, MONTH_REPORTED_TO_PALBS DATE,
REAL_RETURN_DATE DATE, REGISTRATION_DATE DATE, USED_CAR_SALE_DATE DATE
"""

# Second used-car sales feed, with its own column spellings.
USED_CAR_SALES_SECONDARY = """
ACCOUNTNAME_NVA STRING, ACCOUNT_NAME STRING, BODYGROUP_LOCAL STRING, BODY_GROUP STRING,
BUY_BACK STRING, CAR_SOLD_Y_N STRING, CD_COMPANY STRING, COLOR STRING, CONTRACT_NUMBER STRING,
CONTRACT_STATUS_LOCAL STRING, CONTRACT_TYPE_LOCAL STRING, COUNTRY STRING, CURRENCY STRING,
DETAILED_MODEL STRING, FUEL_LOCAL STRING, FUEL_TYPE STRING, GEARBOX STRING,
GEARBOX_LOCAL STRING, GENERIC_MODEL STRING, HOLDING_CONTRACT_STATUS STRING,
HOLDING_CONTRACT_TYPE STRING, HOLDING_CUSTOMERPROFILE STRING, INSCOPE STRING,
KEY_CONTRACT STRING, LEASE_BACK STRING, MAKE STRING, MARKET_SECTOR STRING, MODEL_LOCAL STRING,
PLATE STRING, SALE_CHANNEL STRING, SALE_CHANNEL_LOCAL STRING, SOURCE_SYS STRING,
TERMINATION_REASON STRING, THA_NORMALIZED_NAME STRING, UPLIFT_PALBS_ACCOUNT STRING,
VEHICLETYPE_LOCAL STRING, VEHICLE_TYPE STRING, VEHICLE_TYPE_PALBS STRING, VEH_STATUS STRING,
VEH_STATUS_CD STRING, VIN STRING, AGE_VEHICLE BIGINT, CONTRACTUAL_KM BIGINT,
CONTRACT_DURATION BIGINT, CUBIC_ENGINE_CAPACITY BIGINT, DIN_HORSEPOWER BIGINT,
DOORS_NUMBER BIGINT, MODEL_AGE BIGINT, REAL_RETURN_KM BIGINT, ROUND_AGE_SALES BIGINT,
SEATNB BIGINT, START_KM BIGINT, STOCK_DAYS BIGINT, CO2_EMISSIONS DOUBLE,
LIST_PRICE_ACCESSORIES DOUBLE, LP_OPTIONS DOUBLE, NET_BOOK_VALUE DOUBLE, PROFIT_SHARE DOUBLE,
REFURBISHMENT_COST DOUBLE, RESIDUALVALUEWITHOUTVAT DOUBLE, RV_BASE_AMOUNT DOUBLE,
RV_UCS_PCT DOUBLE, RV_UCS_PCT2 DOUBLE, TOTAL_SALE_PRICE DOUBLE, UCS_RESULT DOUBLE,
UPLIFT_AMOUNT DOUBLE, USED_CAR_SALE_AMOUNT DOUBLE, VAT DOUBLE,
VEHICLE_INVENTORY_PROVISION DOUBLE, CONTRACT_RETURN_DATE DATE, CONTRACT_START_DATE DATE,
MONTH_REPORTED_TO_PALBS DATE, REAL_RETURN_DATE DATE, REGISTRATION_DATE DATE,
USED_CAR_SALE_DATE DATE
"""

# Contract master: one row per (subsidiaryCode, contractCode) in principle.
CONTRACT_MASTER = """
contractCode STRING, subsidiaryCode STRING, vehicleCode STRING, contractStatusCode STRING,
productFamilyCode STRING, contractDurationExtension BIGINT,
contractDurationInitialyEstimated BIGINT, contractDurationReestimated BIGINT,
contractMileageInitialyEstimated BIGINT, contractMileageReestimated BIGINT,
contractMileageStart BIGINT, contractDateForecastTermination DATE, contractDateOrdering DATE,
contractDateTermination DATE, contractRealStartDate DATE, dataActionDate TIMESTAMP_NTZ,
insertDate DATE, contractIsBuyBack BOOLEAN
"""

# Vehicle master: one row per (subsidiaryCode, vehicleCode) in principle.
VEHICLE_MASTER = """
subsidiaryCode STRING, vehicleCode STRING, vehCharBodyCode STRING, vehCharColorExtCode STRING,
vehCharEnergyCode STRING, vehCharJatoCode STRING, vehCharMakeCode STRING, vehCharModel STRING,
vehCharModelVersion STRING, vehCharStatusCode STRING, vehCharTransmissionCode STRING,
vehCharTypeCode STRING, vehPriceWOLCurrency STRING, vehRegPlateNumber STRING,
vehicleIdentificationNumber STRING, vehCharDoorNb BIGINT, vehCharGearNb BIGINT,
vehCharModelYear BIGINT, vehCharPowerCC BIGINT, vehCharPowerDIN BIGINT, vehCharPowerKW BIGINT,
vehCharSeatNb BIGINT, vehCharWeightMax BIGINT, vehCharWeightNet BIGINT,
vehCharCO2Emission DOUBLE, vehCharConsumption DOUBLE, vehPriceOLWOVATAmount DOUBLE,
vehPriceONWoVATAmount DOUBLE, vehPriceWOLVATRate DOUBLE, vehPriceWONWoVATAmount DOUBLE,
vehPriceWoOLWoVATAmount DOUBLE, vehCharIsBoughtNew BOOLEAN
"""

# Odometer readings, several per contract.
MILEAGE_READINGS = """
subsidiaryCode STRING, vehicleDelivery_contractCode STRING, vehicleDelivery_vehicleCode STRING,
vehicleDelivery_vehicleMileageCurrent BIGINT, deliveryDate DATE
"""

# Monthly accounting per contract.
LEASE_ACCOUNTING = """
subsidiaryCode STRING, contractCode STRING, cutOffDate DATE, acquisitionCostAmount DOUBLE,
netBookValueAmount DOUBLE
"""

# Live depreciation history per contract.
LEASE_DEPRECIATION = """
subsidiaryCode STRING, contractCode STRING, cutOffDate DATE, monthlyDepreciationAmount DOUBLE
"""

# Subsidiary dimension with refresh wave.
SUBSIDIARIES = """
subsidiaryCode STRING, COMPANYNAME STRING, HUBCODE STRING, BOSSYSTEM STRING,
COUNTRYCODE STRING, ISO_COUNTRY_CODE STRING, CURRENCYCODE STRING, REFRESH_WAVE INT
"""

# Exchange-rate history, local units per euro.
FX_RATES = "CURRENCYCODE STRING, VALIDITYDATE DATE, AVGRATE DOUBLE"

# Public holidays per country.
HOLIDAYS = "country STRING, holiday DATE, holiday_name STRING"

# Battery specification history per (subsidiary, model code).
BATTERY_SPECS = """
dataHeader_subsidiaryCode STRING, jatocode STRING, vehiclebatterycapacity DOUBLE,
vehicleelectricrange DOUBLE, dataHeader_current BOOLEAN
"""

TABLE_SCHEMAS: dict[str, str] = {
    "fleet_auto": FLEET_AUTO,
    "fleet_manual": FLEET_MANUAL,
    "fleet_secondary": FLEET_SECONDARY,
    "lease_orders": LEASE_ORDERS,
    "used_car_sales": USED_CAR_SALES,
    "used_car_sales_secondary": USED_CAR_SALES_SECONDARY,
    "contract_master": CONTRACT_MASTER,
    "vehicle_master": VEHICLE_MASTER,
    "mileage_readings": MILEAGE_READINGS,
    "lease_accounting": LEASE_ACCOUNTING,
    "lease_depreciation": LEASE_DEPRECIATION,
    "subsidiaries": SUBSIDIARIES,
    "fx_rates": FX_RATES,
    "holidays": HOLIDAYS,
    "battery_specs": BATTERY_SPECS,
}


def schema_of(table: str) -> StructType:
    """The declared schema of an input table as a ``StructType``."""
    return StructType.fromDDL(" ".join(TABLE_SCHEMAS[table].split()))
