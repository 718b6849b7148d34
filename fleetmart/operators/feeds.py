"""Feed normalisation: each source mapped to the contract table's column names.

A mapping is data: target column -> source column name or ``Column``. Each
``feed_*`` function applies its mapping in one projection, adds the lineage tag
``SOURCE_TABLE`` and the feed's derived columns. Conforming to the full target
schema (typed NULL padding, casting) is left to :func:`conform_columns`, so
each feed stays a narrow projection until the union.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions import columns as X
from fleetmart.operators.relational import exclude_covered_groups, latest_batch, unreported
from fleetmart.operators.schema import map_columns

# Column mapping of the automated fleet feed (target name: source column).
FLEET_COLUMNS = {
    "BUY_BACK_AGREEMENT_FLAG": "BUY_BACK",
    "CC": "CC",
    "CD_CURRENCY": "CD_CURRENCY",
    "CO2_EMISSIONS": "CO2_EMISSIONS",
    "CONTRACTUAL_KM": "CONTRACTUAL_KM",
    "CONTRACT_DURATION": "CONTRACT_DURATION",
    "CONTRACT_NUMBER": "CD_CONTRACT",
    "CONTRACT_STATUS_HOLDING": "HOLDING_CONTRACT_STATUS",
    "CONTRACT_STATUS_LOCAL_CODE": "CONTRACT_STATUS_LOCAL",
    "COUNTRY": "DESC_COUNTRY",
    "CUSTOMER_LEGAL_TYPE": "HOLDING_CUSTOMERPROFILE",
    "CUSTOMER_NAME": "ACCOUNT_NAME",
    "DATE_INS": "DATE_INS",
    "DATE_REFRESH": "DATE_REFRESH",
    "DESC_COMPANY": "DESC_COMPANY",
    "DIN_HORSEPOWER": "DIN",
    "DOORS_NUMBER": "CD_DOORS_NUMBER",
    "EST_RETURN_DATE": "CD_DAY_RETURN",
    "FUEL_TYPE_HOLDING": "DESC_FUELTYPE",
    "FUEL_TYPE_LOCAL_CODE": "FUEL_LOCAL",
    "FUEL_TYPE_PREDICTED": "FUEL_PREDICTED",
    "FUNDED_FLEET": "FUNDED_FLEET",
    "INSCOPE": "INSCOPE",
    "KEY_CONTRACT": "KEY_CONTRACT",
    "MAKE_HOLDING": "DESC_MAKE",
    "MAKE_LOCAL_CODE": "MODEL_LOCAL",
    "MARKET_SECTOR_HOLDING": "DESC_MAKETSECTOR",
    "MIGRATED_FLAG": "MIGRATED",
    "MODEL_DESCRIPTION": "DESC_MODDESCRIPTION",
    "MODEL_HOLDING": "DESC_GENERIC_MODEL",
    "NETBOOKVALUEAMOUNT": "NETBOOKVALUEAMOUNT",
    "ORDER_DATE": "ORDERING_DATE",
    "OVERDUE_DAYS_CURRENT": "AVG_OVERDUE_DAYS",
    "OVERDUE_FLAG": "ISOVERDUE",
    "PLATE": "CD_PLATE",
    "PRICE_OPTIONAL_AM_LOC": "AVG_PRICE_OPTIONAL",
    "PRICE_VEHICLE_AM_LOC": "AVG_PRICE_VEHICLE",
    "PRICE_VEHICLE_DISC_AM_LOC": "AVG_DISCOUNT_PRICE",
    "PRODUCT_TYPE_HOLDING": "HOLDING_CONTRACT_TYPE",
    "PRODUCT_TYPE_LOCAL_CODE": "CONTRACT_TYPE_LOCAL",
    "RV_BASE_AM_LOC": "RV_BASE_AMOUNT",
    "SEAT_NUMBER": "SEATNB",
    "SNAPSHOT_PERIOD": "DATE_FROM",
    "START_DATE": "CD_DAY_START",
    "START_KM": "START_KM",
    "SUBSIDIARY_CODE": "CD_COMPANY",
    "SUBSIDIARY_NAME": "DESC_COMPANY",
    "THA_NORMALIZED_NAME": "THA_NORMALIZED_NAME",
    "TRANSMISSION_HOLDING": "GEAR_BOX",
    "TRANSMISSION_LOCAL_CODE": "GEAR_BOX_LOCAL",
    "USED_CAR_LEASE_FLAG": "LEASE_BACK",
    "VAT_PCT": "VAT",
    "VEHICLE_BODY_HOLDING": "BODY_GROUP",
    "VEHICLE_BODY_LOCAL_CODE": "BODYGROUP_LOCAL",
    "VEHICLE_COLOR": "COLOR",
    "VEHICLE_STATUS_HOLDING": "VEH_STATUS_DESC",
    "VEHICLE_STATUS_LOCAL_CODE": "VEH_STATUS_CD",
    "VEHICLE_TYPE_HOLDING": "DESC_VEHICLETYPE",
    "VEHICLE_TYPE_LOCAL_CODE": "VEHICLETYPE_LOCAL",
    "VIN": "VIN",
}

# Column mapping of the manually submitted fleet files.
FLEET_MANUAL_COLUMNS = {
    "BUY_BACK_AGREEMENT_FLAG": "BUY_BACK",
    "CAMPAIGN": "CAMPAIGN",
    "CC": "CC",
    "CD_CURRENCY": "CD_CURRENCY",
    "CO2_EMISSIONS": "CO2_EMISSIONS",
    "CONTRACTUAL_KM": "CONTRACTUAL_KM",
    "CONTRACT_DURATION": "CONTRACT_DURATION",
    "CONTRACT_NUMBER": "CD_CONTRACT",
    "CONTRACT_STATUS_HOLDING": "HOLDING_CONTRACT_STATUS",
    "COUNTRY": "DESC_COUNTRY",
    "CUSTOMER_NAME": "ACCOUNT_NAME",
    "DATE_REFRESH": "DATE_REFRESH",
    "DESC_COMPANY": "DESC_COMPANY",
    "DIN_HORSEPOWER": "DIN",
    "DOORS_NUMBER": "CD_DOORS_NUMBER",
    "EST_RETURN_DATE": "CD_DAY_RETURN",
    "FUEL_TYPE_HOLDING": "DESC_FUELTYPE",
    "MAKE_HOLDING": "DESC_MAKE",
    "MARKET_SECTOR_HOLDING": "DESC_MAKETSECTOR",
    "MODEL_DESCRIPTION": "DESC_MODDESCRIPTION",
    "MODEL_HOLDING": "DESC_GENERIC_MODEL",
    "OVERDUE_DAYS_CURRENT": "AVG_OVERDUE_DAYS",
    "OVERDUE_FLAG": "ISOVERDUE",
    "PLATE": "CD_PLATE",
    "PRICE_OPTIONAL_AM_LOC": "AVG_PRICE_OPTIONAL",
    "PRICE_VEHICLE_AM_LOC": "AVG_PRICE_VEHICLE",
    "PRICE_VEHICLE_DISC_AM_LOC": "AVG_DISCOUNT_PRICE",
    "PRODUCT_TYPE_HOLDING": "HOLDING_CONTRACT_TYPE",
    "RV_BASE_AM_LOC": "RV_BASE_AMOUNT",
    "SEAT_NUMBER": "SEATNB",
    "SNAPSHOT_PERIOD": "DATE_SNAPSHOT",
    "START_DATE": "CD_DAY_START",
    "START_KM": "START_KM",
    "SUBSIDIARY_CODE": "CD_COMPANY",
    "SUBSIDIARY_NAME": "DESC_COMPANY",
    "THA_NORMALIZED_NAME": "THA_NORMALIZED_NAME",
    "TRANSMISSION_HOLDING": "GEAR_BOX",
    "UCS_RESULT": "UCS_RESULT",
    "USED_CAR_LEASE_FLAG": "LEASE_BACK",
    "VAT": "VAT",
    "VEHICLE_BODY_HOLDING": "BODY_GROUP",
    "VEHICLE_COLOR": "COLOR",
    "VEHICLE_TYPE_HOLDING": "DESC_VEHICLETYPE",
}

# Column mapping of the second fleet feed.
FLEET_SECONDARY_COLUMNS = {
    "BUY_BACK_AGREEMENT_FLAG": "BUY_BACK",
    "CC": "CC",
    "CD_CURRENCY": "CD_CURRENCY",
    "CO2_EMISSIONS": "CO2_EMISSIONS",
    "CONTRACTUAL_KM": "CONTRACTUAL_KM",
    "CONTRACT_DURATION": "CONTRACT_DURATION",
    "CONTRACT_NUMBER": "CD_CONTRACT",
    "CONTRACT_STATUS_HOLDING": "HOLDING_CONTRACT_STATUS",
    "CONTRACT_STATUS_LOCAL_CODE": "CONTRACT_STATUS_LOCAL",
    "COUNTRY": "DESC_COUNTRY",
    "CUSTOMER_LEGAL_TYPE": "HOLDING_CUSTOMERPROFILE",
    "DATE_REFRESH": "DATE_REFRESH",
    "DIN_HORSEPOWER": "DIN",
    "DOORS_NUMBER": "CD_DOORS_NUMBER",
    "EST_END_BOOK_VALUE_AM_EUR": "BOOK_VALUE_EURO",
    "EST_END_BOOK_VALUE_AM_LOC": "BOOK_VALUE",
    "EST_RETURN_DATE": "CD_DAY_RETURN",
    "FUEL_TYPE_HOLDING": "DESC_FUELTYPE",
    "FUEL_TYPE_LOCAL_CODE": "FUEL_LOCAL",
    "INSCOPE": "INSCOPE",
    "KEY_CONTRACT": "KEY_CONTRACT",
    "LAST_KNOWN_KM_DATE": "LAST_KNOWN_MILEAGE_DATE",
    "MAKE_HOLDING": "DESC_MAKE",
    "MAKE_LOCAL_CODE": "MODEL_LOCAL",
    "MARKET_SECTOR_HOLDING": "DESC_MAKETSECTOR",
    "MIGRATED_FLAG": "MIGRATED",
    "MODEL_DESCRIPTION": "DESC_MODDESCRIPTION",
    "MODEL_HOLDING": "DESC_GENERIC_MODEL",
    "ORDER_DATE": "ORDER_DATE",
    "OVERDUE_DAYS_CURRENT": "AVG_OVERDUE_DAYS",
    "OVERDUE_FLAG": "ISOVERDUE",
    "PLATE": "CD_PLATE",
    "PRICE_OPTIONAL_AM_LOC": "AVG_PRICE_OPTIONAL",
    "PRICE_VEHICLE_AM_LOC": "AVG_PRICE_VEHICLE",
    "PRICE_VEHICLE_DISC_AM_LOC": "AVG_DISCOUNT_PRICE",
    "PRODUCT_TYPE_HOLDING": "HOLDING_CONTRACT_TYPE",
    "PRODUCT_TYPE_LOCAL_CODE": "CONTRACT_TYPE_LOCAL",
    "RV_BASE_AM_LOC": "RV_BASE_AMOUNT",
    "SEAT_NUMBER": "SEATNB",
    "SNAPSHOT_PERIOD": "DATE_FROM",
    "START_DATE": "CD_DAY_START",
    "START_KM": "START_KM",
    "SUBSIDIARY_CODE": "CD_COMPANY",
    "THA_NORMALIZED_NAME": "THA_NORMALIZED_NAME",
    "TRANSMISSION_HOLDING": "GEAR_BOX",
    "TRANSMISSION_LOCAL_CODE": "GEAR_BOX_LOCAL",
    "USED_CAR_LEASE_FLAG": "LEASE_BACK",
    "VEHICLE_BODY_HOLDING": "BODY_GROUP",
    "VEHICLE_BODY_LOCAL_CODE": "BODYGROUP_LOCAL",
    "VEHICLE_COLOR": "COLOR",
    "VEHICLE_STATUS_HOLDING": "VEH_STATUS_DESC",
    "VEHICLE_STATUS_LOCAL_CODE": "VEH_STATUS_CD",
    "VEHICLE_TYPE_HOLDING": "DESC_VEHICLETYPE",
    "VEHICLE_TYPE_LOCAL_CODE": "VEHICLETYPE_LOCAL",
    "VIN": "VIN",
}

# Column mapping of the orders feed (contracts not yet started).
ORDER_COLUMNS = {
    "BUY_BACK_AGREEMENT_FLAG": "BUY_BACK",
    "CD_CURRENCY": "CD_CURRENCY",
    "CO2_EMISSIONS": "CO2_EMISSIONS",
    "CONTRACTUAL_KM": "CONTRACTUAL_KM",
    "CONTRACT_DURATION": "CONTRACT_DURATION",
    "CONTRACT_NUMBER": "CD_CONTRACT",
    "CONTRACT_STATUS_HOLDING": "HOLDING_CONTRACT_STATUS",
    "CONTRACT_STATUS_LOCAL_CODE": "CONTRACT_STATUS_LOCAL",
    "COUNTRY": "DESC_COUNTRY",
    "CUSTOMER_LEGAL_TYPE": "HOLDING_CUSTOMERPROFILE",
    "CUSTOMER_NAME": "CUSTOMER_NAME",
    "DATE_INS": "DATE_INS",
    "DESC_COMPANY": "DESC_COMPANY",
    "DIN_HORSEPOWER": "DIN",
    "DOORS_NUMBER": "CD_DOORS_NUMBER",
    "EST_RETURN_DATE": "CD_DAY_RETURN",
    "FUEL_TYPE_HOLDING": "DESC_FUELTYPE",
    "FUEL_TYPE_LOCAL_CODE": "FUEL_LOCAL",
    "KEY_CONTRACT": "KEY_CONTRACT",
    "MAKE_HOLDING": "DESC_MAKE",
    "MAKE_LOCAL_CODE": "MODEL_LOCAL",
    "MARKET_SECTOR": "MARKET_SECTOR",
    "MARKET_SECTOR_HOLDING": "MARKET_SECTOR",
    "MODEL_DESCRIPTION": "DESC_MODDESCRIPTION",
    "MODEL_HOLDING": "DESC_GENERIC_MODEL",
    "ORDER_DATE": "CONTRACTDATEORDERING",
    "OVERDUE_FLAG": "ISOVERDUE",
    "PLATE": "CD_PLATE",
    "PRICE_OPTIONAL_AM_LOC": "AVG_PRICE_OPTIONAL",
    "PRICE_VEHICLE_AM_LOC": "AVG_PRICE_VEHICLE",
    "PRICE_VEHICLE_DISC_AM_LOC": "AVG_DISCOUNT_PRICE",
    "PRODUCT_TYPE_HOLDING": "HOLDING_CONTRACT_TYPE",
    "PRODUCT_TYPE_LOCAL_CODE": "CONTRACT_TYPE_LOCAL",
    "RV_BASE_AM_LOC": "residualValueAmount",
    "SEAT_NUMBER": "SEATNB",
    "START_DATE": "CD_DAY_START",
    "START_KM": "START_KM",
    "SUBSIDIARY_CODE": "CD_COMPANY",
    "SUBSIDIARY_NAME": "DESC_COMPANY",
    "TRANSMISSION_HOLDING": "DESC_GEARBOX",
    "TRANSMISSION_LOCAL_CODE": "GEAR_BOX_LOCAL",
    "USED_CAR_LEASE_FLAG": "LEASE_BACK",
    "VAT": "VAT",
    "VEHICLE_BODY_HOLDING": "DESC_BODYGROUP",
    "VEHICLE_BODY_LOCAL_CODE": "BODYGROUP_LOCAL",
    "VEHICLE_COLOR": "COLOR",
    "VEHICLE_STATUS_LOCAL_CODE": "VEH_STATUS_CD",
    "VEHICLE_TYPE_HOLDING": "DESC_VEHICLETYPE",
    "VEHICLE_TYPE_LOCAL_CODE": "VEHICLETYPE_LOCAL",
    "VIN": "VIN",
}

# Column mapping of the used-car sales feed.
USED_SALES_COLUMNS = {
    "ACCOUNTNAME_NVA": "ACCOUNTNAME_NVA",
    "ACT_END_BOOK_VALUE_AM_LOC": "NET_BOOK_VALUE",
    "AGE_VEHICLE": "AGE_VEHICLE",
    "BUY_BACK_AGREEMENT_FLAG": "BUY_BACK",
    "CAR_SOLD": "CAR_SOLD_Y_N",
    "CC": "CC",
    "CD_CURRENCY": "CD_CURRENCY",
    "CO2_EMISSIONS": "CO2_EMISSIONS",
    "CONTRACTUAL_KM": "CONTRACTUAL_KM",
    "CONTRACT_DURATION": "CONTRACT_DURATION",
    "CONTRACT_NUMBER": "CD_CONTRACT",
    "CONTRACT_RETURN_DATE": "CONTRACT_RETURN_DATE",
    "CONTRACT_START_DATE": "CONTRACT_START_DATE",
    "CONTRACT_STATUS_HOLDING": "HOLDING_CONTRACT_STATUS",
    "CONTRACT_STATUS_LOCAL_CODE": "CONTRACT_STATUS_LOCAL",
    "COUNTRY": "DESC_COUNTRY",
    "CUSTOMER_DISPUTES_AM_LOC": "CUSTOMER_DISPUTES",
    "CUSTOMER_ID": "CUSTOMER_ID",
    "CUSTOMER_LEGAL_TYPE": "HOLDING_CUSTOMERPROFILE",
    "DATE_REFRESH": "DATE_REFRESH",
    "DELIVERY_COLLECTION_COSTS_AM_LOC": "DELIVERY_COLLECTION_COSTS",
    "DIN_HORSEPOWER": "DIN",
    "DOORS_NUMBER": "CD_DOORS_NUMBER",
    "EARLY_TERM_INCOME_AM_LOC": "EARLY_TERMINATION_INCOME",
    "ENDED_REASON_HOLDING": "TERMINATION_REASON",
    "ERROR_MSG": "ERROR_MSG",
    "EST_RETURN_DATE": "CONTRACT_RETURN_DATE",
    "EXCESS_MILEAGE_AM_LOC": "EXCESS_MILEAGE_CHARGE",
    "EXCESS_MILEAGE_CHARGE_MAINT": "EXCESS_MILEAGE_CHARGE_MAINT",
    "EXCLUDE_FOR_ANALYSIS": "EXCLUDE_FOR_ANALYSIS",
    "FUEL_TYPE_HOLDING": "DESC_FUELTYPE",
    "FUEL_TYPE_LOCAL_CODE": "FUEL_LOCAL",
    "INCLUDED_IN_PALBS": "INCLUDED_IN_PALBS",
    "INSCOPE": "INSCOPE",
    "KEY_CONTRACT": "KEY_CONTRACT",
    "LP_OPTIONS": "LP_OPTIONS",
    "MAKE_HOLDING": "DESC_MAKE",
    "MAKE_LOCAL_CODE": "MODEL_LOCAL",
    "MARKETING_OTHER_COSTS_AM_LOC": "MARKETING_OTHER_SALE_COSTS",
    "MARKET_SECTOR": "MARKET_SECTOR",
    "MARKET_SECTOR_HOLDING": "MARKET_SECTOR",
    "MODEL_AGE": "MODEL_AGE",
    "MODEL_DESCRIPTION": "DESC_MODDESCRIPTION",
    "MODEL_HOLDING": "DESC_GENERIC_MODEL",
    "MONTH_REPORTED_TO_PALBS": "MONTH_REPORTED_TO_PALBS",
    "NET_BOOK_VALUE": "NET_BOOK_VALUE",
    "NET_GUIDE_BOOK_VALUE": "NET_GUIDE_BOOK_VALUE",
    "NEW_BODYGROUP": "NEW_BODYGROUP",
    "NEW_GEARBOX": "NEW_GEARBOX",
    "PER_UCS": "PER_UCS",
    "PLATE": "CD_PLATE",
    "PRICE_OPTIONAL_AM_LOC": "AVG_PRICE_OPTIONAL",
    "PRICE_TOTAL_AM_LOC": "TOTAL_SALE_PRICE",
    "PRICE_VEHICLE_AM_LOC": "AVG_PRICE_VEHICLE",
    "PRICE_VEHICLE_DISC_AM_LOC": "AVG_DISCOUNT_PRICE",
    "PROCEEDS_FROM_SALE_AM_LOC": "GROUP_PROCCEDS",
    "PRODUCT_TYPE_HOLDING": "HOLDING_CONTRACT_TYPE",
    "PRODUCT_TYPE_LOCAL_CODE": "CONTRACT_TYPE_LOCAL",
    "PROFIT_SHARING": "PROFIT_SHARE",
    "REAL_RETURN_DATE": "REAL_RETURN_DATE",
    "REAL_RETURN_KM": "REAL_RETURN_KM",
    "RECONDITIONING_INCOME_AM_LOC": "RECONDITIONING_INCOME_BILLED",
    "REFURBISHMENT_COST": "REFURBISHMENT_COST",
    "REFURBISHMENT_COST_AM_LOC": "REFURBISHMENT_COST",
    "REGISTRATION_DATE": "REGISTRATION_DATE",
    "REMARKETING_CHANNEL_HOLDING": "SALE_CHANNEL",
    "REMARKETING_CHANNEL_LOCAL_CODE": "SALE_CHANNEL_LOCAL",
    "RESIDUALVALUEWITHOUTVAT": "RESIDUALVALUEWITHOUTVAT",
    "ROUND_AGE_SALES": "ROUND_AGE_SALES",
    "RV_BASE_AM_LOC": "RV_BASE_AMOUNT",
    "RV_UCS_PCT2": "RV_UCS_PCT2",
    "SALE_DATE": "USED_CAR_SALE_DATE",
    "SEAT_NUMBER": "SEATNB",
    "SNAPSHOT_PERIOD": "MONTH_REPORTED_TO_PALBS",
    "SOURCE_SYS": "SOURCE_SYS",
    "START_DATE": "CONTRACT_START_DATE",
    "START_KM": "START_KM",
    "STOCK_DAYS": "STOCK_DAYS",
    "SUBSIDIARY_CODE": "CD_COMPANY",
    "SUBSIDIARY_NAME": "DESC_COMPANY",
    "TERMINATION_REASON": "TERMINATION_REASON",
    "TRANSMISSION_HOLDING": "DESC_GEARBOX",
    "TRANSMISSION_LOCAL_CODE": "GEARBOX_LOCAL",
    "UCS_PCT": "RV_UCS_PCT",
    "UCS_PERFORMANCE": "UCS_PERFORMANCE",
    "UCS_RESULT_AM_LOC": "UCS_RESULT",
    "UPLIFT": "UPLIFT",
    "UPLIFT_AMOUNT": "UPLIFT_AMOUNT",
    "UPLIFT_PALBS_ACCOUNT": "UPLIFT_PALBS_ACCOUNT",
    "USED_CAR_LEASE_FLAG": "LEASE_BACK",
    "USED_CAR_SALE_AMOUNT": "USED_CAR_SALE_AMOUNT",
    "VAT": "VAT",
    "VEHICLETYPE_LOCAL": "VEHICLETYPE_LOCAL",
    "VEHICLE_BODY_HOLDING": "DESC_BODYGROUP",
    "VEHICLE_BODY_LOCAL_CODE": "BODYGROUP_LOCAL",
    "VEHICLE_COLOR": "COLOR",
    "VEHICLE_INVENTORY_PROVISION": "VEHICLE_INVENTORY_PROVISION",
    "VEHICLE_STATUS_LOCAL_CODE": "VEH_STATUS_CD",
    "VEHICLE_TYPE_HOLDING": "DESC_VEHICLETYPE",
    "VEHICLE_TYPE_LOCAL_CODE": "VEHICLETYPE_LOCAL",
    "VEHICLE_TYPE_PALBS": "VEHICLE_TYPE_PALBS",
    "VEH_STATUS": "VEH_STATUS",
}

# Column mapping of the second used-car sales feed.
USED_SALES_SECONDARY_COLUMNS = {
    "ACCOUNTNAME_NVA": "ACCOUNTNAME_NVA",
    "AGE_VEHICLE": "AGE_VEHICLE",
    "BUY_BACK_AGREEMENT_FLAG": "BUY_BACK",
    "CAR_SOLD": "CAR_SOLD_Y_N",
    "CC": "CUBIC_ENGINE_CAPACITY",
    "CD_CURRENCY": "CURRENCY",
    "CO2_EMISSIONS": "CO2_EMISSIONS",
    "CONTRACTUAL_KM": "CONTRACTUAL_KM",
    "CONTRACT_DURATION": "CONTRACT_DURATION",
    "CONTRACT_NUMBER": "CONTRACT_NUMBER",
    "CONTRACT_STATUS_HOLDING": "HOLDING_CONTRACT_STATUS",
    "CONTRACT_STATUS_LOCAL_CODE": "CONTRACT_STATUS_LOCAL",
    "COUNTRY": "COUNTRY",
    "CUSTOMER_LEGAL_TYPE": "HOLDING_CUSTOMERPROFILE",
    "CUSTOMER_NAME": "ACCOUNT_NAME",
    "DIN_HORSEPOWER": "DIN_HORSEPOWER",
    "DOORS_NUMBER": "DOORS_NUMBER",
    "EST_RETURN_DATE": "CONTRACT_RETURN_DATE",
    "FUEL_TYPE_HOLDING": "FUEL_TYPE",
    "FUEL_TYPE_LOCAL_CODE": "FUEL_LOCAL",
    "INSCOPE": "INSCOPE",
    "KEY_CONTRACT": "KEY_CONTRACT",
    "LP_OPTIONS": "LP_OPTIONS",
    "MAKE_HOLDING": "MAKE",
    "MAKE_LOCAL_CODE": "MODEL_LOCAL",
    "MARKET_SECTOR": "MARKET_SECTOR",
    "MARKET_SECTOR_HOLDING": "MARKET_SECTOR",
    "MODEL_AGE": "MODEL_AGE",
    "MODEL_DESCRIPTION": "DETAILED_MODEL",
    "MODEL_HOLDING": "GENERIC_MODEL",
    "PLATE": "PLATE",
    "PRICE_ACCESSORIES_AM_LOC": "LIST_PRICE_ACCESSORIES",
    "PRICE_TOTAL_AM_LOC": "TOTAL_SALE_PRICE",
    "PRODUCT_TYPE_HOLDING": "HOLDING_CONTRACT_TYPE",
    "PRODUCT_TYPE_LOCAL_CODE": "CONTRACT_TYPE_LOCAL",
    "PROFIT_SHARING": "PROFIT_SHARE",
    "REAL_RETURN_DATE": "REAL_RETURN_DATE",
    "REAL_RETURN_KM": "REAL_RETURN_KM",
    "REFURBISHMENT_COST": "REFURBISHMENT_COST",
    "REGISTRATION_DATE": "REGISTRATION_DATE",
    "REMARKETING_CHANNEL_HOLDING": "SALE_CHANNEL",
    "REMARKETING_CHANNEL_LOCAL_CODE": "SALE_CHANNEL_LOCAL",
    "RESIDUALVALUEWITHOUTVAT": "RESIDUALVALUEWITHOUTVAT",
    "ROUND_AGE_SALES": "ROUND_AGE_SALES",
    "RV_BASE_AM_LOC": "RV_BASE_AMOUNT",
    "RV_UCS_PCT2": "RV_UCS_PCT2",
    "SALE_DATE": "USED_CAR_SALE_DATE",
    "SEAT_NUMBER": "SEATNB",
    "SNAPSHOT_PERIOD": "MONTH_REPORTED_TO_PALBS",
    "SOURCE_SYS": "SOURCE_SYS",
    "START_DATE": "CONTRACT_START_DATE",
    "START_KM": "START_KM",
    "STOCK_DAYS": "STOCK_DAYS",
    "SUBSIDIARY_CODE": "CD_COMPANY",
    "TERMINATION_REASON": "TERMINATION_REASON",
    "THA_NORMALIZED_NAME": "THA_NORMALIZED_NAME",
    "TRANSMISSION_HOLDING": "GEARBOX",
    "TRANSMISSION_LOCAL_CODE": "GEARBOX_LOCAL",
    "UCS_PCT": "RV_UCS_PCT",
    "UCS_RESULT_AM_LOC": "UCS_RESULT",
    "UPLIFT_AMOUNT": "UPLIFT_AMOUNT",
    "UPLIFT_PALBS_ACCOUNT": "UPLIFT_PALBS_ACCOUNT",
    "USED_CAR_LEASE_FLAG": "LEASE_BACK",
    "USED_CAR_SALE_AMOUNT": "USED_CAR_SALE_AMOUNT",
    "VAT": "VAT",
    "VEHICLE_BODY_HOLDING": "BODY_GROUP",
    "VEHICLE_BODY_LOCAL_CODE": "BODYGROUP_LOCAL",
    "VEHICLE_COLOR": "COLOR",
    "VEHICLE_INVENTORY_PROVISION": "VEHICLE_INVENTORY_PROVISION",
    "VEHICLE_STATUS_LOCAL_CODE": "VEH_STATUS_CD",
    "VEHICLE_TYPE_HOLDING": "VEHICLE_TYPE",
    "VEHICLE_TYPE_LOCAL_CODE": "VEHICLETYPE_LOCAL",
    "VEHICLE_TYPE_PALBS": "VEHICLE_TYPE_PALBS",
    "VEH_STATUS": "VEH_STATUS",
    "VIN": "VIN",
}

# Stock rows: contract-master columns (prefix c.) and vehicle-master columns (v.).
STOCK_COLUMNS = {
    "ACT_RETURN_DATE": "contractDateTermination",
    "CC": "vehCharPowerCC",
    "CD_CURRENCY": "vehPriceWOLCurrency",
    "CO2_EMISSIONS": "vehCharCO2Emission",
    "CONTRACTUAL_KM_UPDATED": "contractMileageReestimated",
    "CONTRACT_DURATION_INITIAL": "contractDurationInitialyEstimated",
    "CONTRACT_DURATION_UPDATED": "contractDurationReestimated",
    "CONTRACT_NUMBER": "contractCode",
    "CONTRACT_STATUS_LOCAL_CODE": "contractStatusCode",
    "DIN_HORSEPOWER": "vehCharPowerDIN",
    "DOORS_NUMBER": "vehCharDoorNb",
    "EARLY_OVERDUE_DAYS_ACTUAL": "contractDurationExtension",
    "ELECTRICITY_CONSUMPTION": "vehCharPowerKW",
    "EST_RETURN_DATE": "contractDateForecastTermination",
    "FUEL_CONSUMPTION": "vehCharConsumption",
    "FUEL_TYPE_LOCAL_CODE": "vehCharEnergyCode",
    "GEARS_NUMBER": "vehCharGearNb",
    "GROSS_WEIGHT": "vehCharWeightMax",
    "MAKE_LOCAL_CODE": "vehCharMakeCode",
    "MODEL_DESCRIPTION": "vehCharModel",
    "MODEL_VERSION": "vehCharModelVersion",
    "MODEL_YEAR": "vehCharModelYear",
    "ORDER_DATE": "contractDateOrdering",
    "PLATE": "vehRegPlateNumber",
    "PRICE_OPTIONAL_AM_LOC": "vehPriceOLWOVATAmount",
    "PRICE_VEHICLE_AM_LOC": "vehPriceWoOLWoVATAmount",
    "PRICE_VEHICLE_DISC_AM_LOC": "vehPriceWONWoVATAmount",
    "PRODUCT_TYPE_LOCAL_CODE": "productFamilyCode",
    "SEAT_NUMBER": "vehCharSeatNb",
    "SNAPSHOT_PERIOD": "insertDate",
    "START_DATE": "contractRealStartDate",
    "START_KM": "contractMileageStart",
    "SUBSIDIARY_CODE": "subsidiaryCode",
    "TARE_WEIGHT": "vehCharWeightNet",
    "TRANSMISSION_LOCAL_CODE": "vehCharTransmissionCode",
    "VAT_PCT": "vehPriceWOLVATRate",
    "VEHICLECODE": "vehicleCode",
    "VEHICLE_BODY_LOCAL_CODE": "vehCharBodyCode",
    "VEHICLE_COLOR": "vehCharColorExtCode",
    "VEHICLE_STATUS_LOCAL_CODE": "vehCharStatusCode",
    "VEHICLE_TYPE_LOCAL_CODE": "vehCharTypeCode",
    "VIN": "vehicleIdentificationNumber",
}

# Stock attributes the masters cannot supply: left NULL (customer name is redacted).
STOCK_UNKNOWN = ("PRODUCT_TYPE_HOLDING", "CONTRACT_STATUS_HOLDING", "CUSTOMER_LEGAL_TYPE",
                 "VEHICLE_BODY_HOLDING", "VEHICLE_TYPE_HOLDING", "MAKE_HOLDING",
                 "FUEL_TYPE_HOLDING", "TRANSMISSION_HOLDING")
REDACTED_NAME = "MASKED"


def _feed(df: DataFrame, mapping: dict, tag: str, derived: dict) -> DataFrame:
    cols = {"SOURCE_TABLE": F.lit(tag)}
    cols.update({k: F.col(v) for k, v in mapping.items()})
    cols.update(derived)
    return map_columns(df, cols)


def _durations(duration: str, start_km: str, contracted_km: str) -> dict:
    return {"EST_TOTAL_DURATION": X.duration_months(duration),
            "EST_TOTAL_KM": X.total_distance(start_km, contracted_km)}


def feed_fleet(df: DataFrame) -> DataFrame:
    """Automated fleet report -> contract rows tagged ``FLEET``; the funded flag is taken as sent."""
    return _feed(df, FLEET_COLUMNS, "FLEET",
                 _durations("CONTRACT_DURATION", "START_KM", "CONTRACTUAL_KM"))


def manual_feed_rows(manual: DataFrame, automated: DataFrame) -> DataFrame:
    """The manual rows the contract table uses.

    Source precedence: subsidiaries with any ``automated`` row are dropped; of
    the others only each subsidiary's highest campaign is kept (all its rows).
    Rows with a NULL subsidiary or campaign are dropped.
    """
    uncovered = exclude_covered_groups(manual, automated, "CD_COMPANY")
    return latest_batch(uncovered, "CD_COMPANY", "CAMPAIGN")


def feed_fleet_manual(manual: DataFrame, automated: DataFrame) -> DataFrame:
    """Manual fleet files -> contract rows tagged ``FLEET_CSV`` (see :func:`manual_feed_rows`)."""
    return map_fleet_manual(manual_feed_rows(manual, automated))


def map_fleet_manual(rows: DataFrame) -> DataFrame:
    """Map manual rows already selected by :func:`manual_feed_rows`, tagged ``FLEET_CSV``."""
    derived = {"KEY_CONTRACT": X.composite_key("CD_COMPANY", "CD_CONTRACT"),
               "FUNDED_FLEET": X.funded_flag("HOLDING_CONTRACT_TYPE"),
               **_durations("CONTRACT_DURATION", "START_KM", "CONTRACTUAL_KM")}
    return _feed(rows, FLEET_MANUAL_COLUMNS, "FLEET_CSV", derived)


def feed_fleet_secondary(df: DataFrame) -> DataFrame:
    """Second fleet feed -> contract rows tagged ``FLEET_LP`` with end book values."""
    derived = {"FUNDED_FLEET": X.funded_flag("HOLDING_CONTRACT_TYPE"),
               **_durations("CONTRACT_DURATION", "START_KM", "CONTRACTUAL_KM")}
    return _feed(df, FLEET_SECONDARY_COLUMNS, "FLEET_LP", derived)


def feed_orders(df: DataFrame) -> DataFrame:
    """Orders -> contract rows tagged ``ORDER``; the period is the month end before the insert."""
    derived = {"SNAPSHOT_PERIOD": X.previous_month_end("DATE_INS"),
               "FUNDED_FLEET": X.funded_flag("HOLDING_CONTRACT_TYPE"),
               **_durations("CONTRACT_DURATION", "START_KM", "CONTRACTUAL_KM")}
    return _feed(df, ORDER_COLUMNS, "ORDER", derived)


def feed_used_sales(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Used-car sales -> contract rows tagged ``UCS_AGG``, exact repeats removed first."""
    derived = {"TOTAL_SALE_AM_LOC": X.total_sale("REFURBISHMENT_COST", "USED_CAR_SALE_AMOUNT",
                                                 "RECONDITIONING_INCOME_BILLED"),
               "ACT_TOTAL_DURATION_AT_SALE": X.days_since("USED_CAR_SALE_DATE", as_of),
               "FUNDED_FLEET": X.funded_flag("HOLDING_CONTRACT_TYPE"),
               **_durations("CONTRACT_DURATION", "START_KM", "CONTRACTUAL_KM")}
    return _feed(df.distinct(), USED_SALES_COLUMNS, "UCS_AGG", derived)


def feed_used_sales_secondary(df: DataFrame) -> DataFrame:
    """Second used-car sales feed -> rows tagged ``UCS_AGG_LP``; technical and loading RV are 0."""
    derived = {"TECHNICAL_RV_AM_LOC": F.lit(0.0), "LOADING_RV_AM_LOC": F.lit(0.0),
               "FUNDED_FLEET": X.funded_flag("HOLDING_CONTRACT_TYPE"),
               **_durations("CONTRACT_DURATION", "START_KM", "CONTRACTUAL_KM")}
    return _feed(df, USED_SALES_SECONDARY_COLUMNS, "UCS_AGG_LP", derived)


def stock_filter(contracts: DataFrame, date_col: str = "contractDateTermination",
                 cutoff_year: int | None = None) -> DataFrame:
    """Contracts not terminated; with ``cutoff_year`` also those ended by that year."""
    keep = F.col(date_col).isNull()
    if cutoff_year is not None:
        keep = keep | (F.year(date_col) <= F.lit(cutoff_year))
    return contracts.where(keep)


def contracts_with_vehicles(contracts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Pair contracts with vehicles on (subsidiary, vehicle), keeping contracts without one.

    All contract columns are kept; vehicle columns other than the two keys are
    added. Repeated keys on either side multiply rows.
    """
    v = vehicles.withColumnsRenamed({"subsidiaryCode": "__v_sub", "vehicleCode": "__v_code"})
    cond = (F.col("subsidiaryCode") == F.col("__v_sub")) & (F.col("vehicleCode") == F.col("__v_code"))
    return contracts.join(v, cond, "left").drop("__v_sub", "__v_code")


def unreported_contracts(contracts: DataFrame, reported_keys: DataFrame) -> DataFrame:
    """Master contracts whose key is not among ``reported_keys`` (KEY_CONTRACT).

    Most running contracts are reported, so this comes before any other join of them.
    """
    keyed = contracts.withColumn("__key", X.composite_key("subsidiaryCode", "contractCode"))
    return unreported(keyed, reported_keys, "__key", "KEY_CONTRACT").drop("__key")


def feed_stock(contracts: DataFrame, vehicles: DataFrame, as_of: dt.date,
               cutoff_year: int | None = None) -> DataFrame:
    """Running contracts from the masters -> contract rows tagged ``STOCK``.

    Distance and duration take the revised estimate when positive, else the
    initial one; the customer name is redacted; flags are rendered as text.
    """
    paired = contracts_with_vehicles(stock_filter(contracts, cutoff_year=cutoff_year), vehicles)
    km = X.effective_estimate("contractMileageReestimated", "contractMileageInitialyEstimated")
    days = X.effective_estimate("contractDurationReestimated", "contractDurationInitialyEstimated")
    derived = {
        "KEY_CONTRACT": X.composite_key("subsidiaryCode", "contractCode"),
        "CONTRACTUAL_KM": km, "CONTRACT_DURATION": days,
        "EST_TOTAL_DURATION": X.duration_months(days),
        "EST_TOTAL_KM": X.total_distance("contractMileageStart", km),
        "INIT_DURATION": X.duration_months("contractDurationInitialyEstimated"),
        "ACT_TOTAL_DURATION_AT_RETURN": X.days_since("contractDateTermination", as_of),
        "CUSTOMER_NAME": F.lit(REDACTED_NAME),
        "BUY_BACK_AGREEMENT_FLAG": X.flag_to_string("contractIsBuyBack"),
        "USED_CAR_LEASE_FLAG": X.flag_to_string("vehCharIsBoughtNew"),
        "DATE_INS": F.col("dataActionDate"),
        "DATE_REFRESH": F.to_date("dataActionDate"),
        **{c: F.lit(None).cast("string") for c in STOCK_UNKNOWN},
    }
    return _feed(paired, STOCK_COLUMNS, "STOCK", derived)
