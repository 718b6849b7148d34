-- Orders, period = last day of the month before the insert date.
SELECT 'ORDER' AS SOURCE_TABLE, CD_COMPANY AS SUBSIDIARY_CODE, CD_CONTRACT AS CONTRACT_NUMBER,
       KEY_CONTRACT, CUSTOMER_NAME, CONTRACTDATEORDERING AS ORDER_DATE,
       residualValueAmount AS RV_BASE_AM_LOC,
       CAST(date_trunc('month', CAST(DATE_INS AS DATE)) AS DATE) - 1 AS SNAPSHOT_PERIOD,
       CAST(CONTRACT_DURATION AS DOUBLE) / 30 AS EST_TOTAL_DURATION,
       START_KM + CONTRACTUAL_KM AS EST_TOTAL_KM,
       CASE WHEN HOLDING_CONTRACT_TYPE IN ('FULL OPERATIONAL LEASING', 'FINANCIAL LEASE', 'POOL FLEET')
            THEN 'Y' ELSE 'N' END AS FUNDED_FLEET
FROM lease_orders
