-- Distinct used-car sales rows with totals and days since sale.
WITH d AS (SELECT DISTINCT * FROM used_car_sales)
SELECT 'UCS_AGG' AS SOURCE_TABLE, CD_COMPANY AS SUBSIDIARY_CODE, CD_CONTRACT AS CONTRACT_NUMBER,
       KEY_CONTRACT, MONTH_REPORTED_TO_PALBS AS SNAPSHOT_PERIOD, USED_CAR_SALE_DATE AS SALE_DATE,
       GROUP_PROCCEDS AS PROCEEDS_FROM_SALE_AM_LOC, DATE_REFRESH,
       REFURBISHMENT_COST + USED_CAR_SALE_AMOUNT + RECONDITIONING_INCOME_BILLED AS TOTAL_SALE_AM_LOC,
       CAST(DATE '2025-12-02' - USED_CAR_SALE_DATE AS BIGINT) AS ACT_TOTAL_DURATION_AT_SALE,
       CASE WHEN HOLDING_CONTRACT_TYPE IN ('FULL OPERATIONAL LEASING', 'FINANCIAL LEASE', 'POOL FLEET')
            THEN 'Y' ELSE 'N' END AS FUNDED_FLEET
FROM d
