-- Every automated fleet row in contract-table names, tagged FLEET.
SELECT 'FLEET' AS SOURCE_TABLE, CD_COMPANY AS SUBSIDIARY_CODE, CD_CONTRACT AS CONTRACT_NUMBER,
       KEY_CONTRACT, DATE_FROM AS SNAPSHOT_PERIOD, ACCOUNT_NAME AS CUSTOMER_NAME,
       HOLDING_CONTRACT_TYPE AS PRODUCT_TYPE_HOLDING, FUNDED_FLEET, ISOVERDUE AS OVERDUE_FLAG,
       AVG_OVERDUE_DAYS AS OVERDUE_DAYS_CURRENT, AVG_PRICE_VEHICLE AS PRICE_VEHICLE_AM_LOC,
       RV_BASE_AMOUNT AS RV_BASE_AM_LOC, DESC_VEHICLETYPE AS VEHICLE_TYPE_HOLDING, CD_CURRENCY,
       CAST(CONTRACT_DURATION AS DOUBLE) / 30 AS EST_TOTAL_DURATION,
       START_KM + CONTRACTUAL_KM AS EST_TOTAL_KM
FROM fleet_auto
