-- Manual files of subsidiaries with no November automated row, newest campaign only.
WITH covered AS (
  SELECT DISTINCT CD_COMPANY FROM fleet_auto
  WHERE DATE_FROM = DATE '2025-11-30' AND CD_COMPANY IS NOT NULL),
m AS (
  SELECT * FROM fleet_manual
  WHERE CD_COMPANY IS NOT NULL AND CAMPAIGN IS NOT NULL
    AND CD_COMPANY NOT IN (SELECT CD_COMPANY FROM covered)),
top AS (SELECT CD_COMPANY, max(CAMPAIGN) AS CAMPAIGN FROM m GROUP BY CD_COMPANY)
SELECT 'FLEET_CSV' AS SOURCE_TABLE, m.CD_COMPANY || '_' || m.CD_CONTRACT AS KEY_CONTRACT,
       m.CD_COMPANY AS SUBSIDIARY_CODE, m.CD_CONTRACT AS CONTRACT_NUMBER, m.CAMPAIGN,
       m.DATE_SNAPSHOT AS SNAPSHOT_PERIOD, m.AVG_PRICE_VEHICLE AS PRICE_VEHICLE_AM_LOC,
       CAST(m.CONTRACT_DURATION AS DOUBLE) / 30 AS EST_TOTAL_DURATION,
       m.START_KM + m.CONTRACTUAL_KM AS EST_TOTAL_KM,
       CASE WHEN m.HOLDING_CONTRACT_TYPE IN ('FULL OPERATIONAL LEASING', 'FINANCIAL LEASE', 'POOL FLEET')
            THEN 'Y' ELSE 'N' END AS FUNDED_FLEET
FROM m JOIN top ON m.CD_COMPANY = top.CD_COMPANY AND m.CAMPAIGN = top.CAMPAIGN
