"""Default schema of the contract table.

The contract table is wide and denormalised. Its schema is a parameter of the
build (:func:`fleetmart.plans.mart.build_contract_mart`); this is the default:
every column a feed maps, the lookup columns, the euro twins of the
local-currency amounts and the ``RATE_DEFAULTED`` audit flag.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

# Amount stems converted from local currency (<stem>_LOC) to euro (<stem>_EUR).
EUR_AMOUNT_STEMS = (
    "ACT_BOOK_VALUE", "ACT_END_BOOK_VALUE_AM", "CUSTOMER_DISPUTES_AM",
    "DELIVERY_COLLECTION_COSTS_AM", "EARLY_TERM_INCOME_AM", "EXCESS_MILEAGE_AM",
    "INVESTMENT_AM", "LOADING_RV_AM", "MARKETING_OTHER_COSTS_AM", "MONTHLY_DEPRECIATION_AM",
    "PRICE_ACCESSORIES_AM", "PRICE_OPTIONAL_AM", "PRICE_OPTIONAL_DISC_AM", "PRICE_TOTAL_AM",
    "PRICE_VEHICLE_AM", "PRICE_VEHICLE_DISC_AM", "PROCEEDS_FROM_SALE_AM",
    "RECONDITIONING_INCOME_AM", "REFURBISHMENT_COST_AM", "RV_BASE_AM", "TECHNICAL_RV_AM",
    "TOTAL_SALE_AM",
)

_STRING = """
SOURCE_TABLE SUBSIDIARY_CODE CONTRACT_NUMBER KEY_CONTRACT SUBSIDIARY_NAME DESC_COMPANY
VEHICLECODE VIN PLATE CD_CURRENCY CURRENCY_ISO CUSTOMER_NAME CUSTOMER_ID ACCOUNTNAME_NVA
CUSTOMER_LEGAL_TYPE THA_NORMALIZED_NAME COUNTRY HUB_NAME BACK_OFFICE_SYSTEM COUNTRY_CODE
COUNTRY_CODE_ISO PRODUCT_TYPE_HOLDING PRODUCT_TYPE_LOCAL_CODE CONTRACT_STATUS_HOLDING
CONTRACT_STATUS_LOCAL_CODE FUNDED_FLEET OVERDUE_FLAG BUY_BACK_AGREEMENT_FLAG
USED_CAR_LEASE_FLAG INSCOPE MIGRATED_FLAG MAKE_HOLDING MAKE_LOCAL_CODE MODEL_HOLDING
MODEL_DESCRIPTION MODEL_VERSION VEHICLE_BODY_HOLDING VEHICLE_BODY_LOCAL_CODE
VEHICLE_TYPE_HOLDING VEHICLE_TYPE_LOCAL_CODE VEHICLETYPE_LOCAL VEHICLE_TYPE_PALBS
VEHICLE_STATUS_HOLDING VEHICLE_STATUS_LOCAL_CODE VEH_STATUS VEHICLE_COLOR
FUEL_TYPE_HOLDING FUEL_TYPE_LOCAL_CODE FUEL_TYPE_PREDICTED TRANSMISSION_HOLDING
TRANSMISSION_LOCAL_CODE MARKET_SECTOR MARKET_SECTOR_HOLDING CAR_SOLD
REMARKETING_CHANNEL_HOLDING REMARKETING_CHANNEL_LOCAL_CODE ENDED_REASON_HOLDING
TERMINATION_REASON ERROR_MSG EXCLUDE_FOR_ANALYSIS INCLUDED_IN_PALBS NEW_BODYGROUP
NEW_GEARBOX SOURCE_SYS UPLIFT_PALBS_ACCOUNT
"""

_BIGINT = """
CAMPAIGN CONTRACTUAL_KM CONTRACTUAL_KM_INITIAL CONTRACTUAL_KM_UPDATED CONTRACT_DURATION
CONTRACT_DURATION_INITIAL CONTRACT_DURATION_UPDATED EST_TOTAL_KM START_KM REAL_RETURN_KM
OVERDUE_DAYS_CURRENT EARLY_OVERDUE_DAYS_ACTUAL ACT_TOTAL_DURATION_AT_RETURN
ACT_TOTAL_DURATION_AT_SALE AGE_VEHICLE MODEL_AGE ROUND_AGE_SALES STOCK_DAYS CC
DIN_HORSEPOWER DOORS_NUMBER SEAT_NUMBER GEARS_NUMBER GROSS_WEIGHT TARE_WEIGHT MODEL_YEAR
ELECTRICITY_CONSUMPTION
"""

_DOUBLE = """
EST_TOTAL_DURATION INIT_DURATION CO2_EMISSIONS FUEL_CONSUMPTION BATTERY_CAPACITY_NOMINAL
BATTERY_RANGE ACT_TOTAL_KM VAT VAT_PCT EXCHANGE_RATE PRICE_VEHICLE_AM_LOC
PRICE_VEHICLE_DISC_AM_LOC PRICE_OPTIONAL_AM_LOC PRICE_OPTIONAL_DISC_AM_LOC
PRICE_ACCESSORIES_AM_LOC PRICE_TOTAL_AM_LOC RV_BASE_AM_LOC TECHNICAL_RV_AM_LOC
LOADING_RV_AM_LOC NETBOOKVALUEAMOUNT NET_BOOK_VALUE NET_GUIDE_BOOK_VALUE
EST_END_BOOK_VALUE_AM_LOC EST_END_BOOK_VALUE_AM_EUR ACT_END_BOOK_VALUE_AM_LOC
ACT_BOOK_VALUE_LOC INVESTMENT_AM_LOC MONTHLY_DEPRECIATION_AM_LOC
PROCEEDS_FROM_SALE_AM_LOC TOTAL_SALE_AM_LOC USED_CAR_SALE_AMOUNT REFURBISHMENT_COST
REFURBISHMENT_COST_AM_LOC RECONDITIONING_INCOME_AM_LOC CUSTOMER_DISPUTES_AM_LOC
DELIVERY_COLLECTION_COSTS_AM_LOC EARLY_TERM_INCOME_AM_LOC EXCESS_MILEAGE_AM_LOC
EXCESS_MILEAGE_CHARGE_MAINT MARKETING_OTHER_COSTS_AM_LOC UCS_RESULT UCS_RESULT_AM_LOC
UCS_PCT RV_UCS_PCT2 PER_UCS UCS_PERFORMANCE UPLIFT UPLIFT_AMOUNT PROFIT_SHARING LP_OPTIONS
RESIDUALVALUEWITHOUTVAT VEHICLE_INVENTORY_PROVISION
"""

_DATE = """
SNAPSHOT_PERIOD START_DATE EST_RETURN_DATE ORDER_DATE ACT_RETURN_DATE CONTRACT_START_DATE
CONTRACT_RETURN_DATE REAL_RETURN_DATE REGISTRATION_DATE SALE_DATE MONTH_REPORTED_TO_PALBS
LAST_KNOWN_KM_DATE DATE_REFRESH
"""


def contract_table_schema() -> StructType:
    """The default contract-table schema (181 columns)."""
    fields = []
    for names, t in ((_STRING, StringType()), (_BIGINT, LongType()), (_DOUBLE, DoubleType()),
                     (_DATE, DateType())):
        fields += [StructField(n, t) for n in names.split()]
    fields.append(StructField("DATE_INS", TimestampNTZType()))
    fields += [StructField(f"{stem}_EUR", DoubleType()) for stem in EUR_AMOUNT_STEMS]
    fields.append(StructField("RATE_DEFAULTED", BooleanType()))
    return StructType(fields)
