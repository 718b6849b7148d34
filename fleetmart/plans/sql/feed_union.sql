-- The four reported feeds stacked, one row per feed row.
WITH covered AS (
  SELECT DISTINCT CD_COMPANY FROM fleet_auto
  WHERE DATE_FROM = DATE '2025-11-30' AND CD_COMPANY IS NOT NULL),
m AS (
  SELECT * FROM fleet_manual
  WHERE CD_COMPANY IS NOT NULL AND CAMPAIGN IS NOT NULL
    AND CD_COMPANY NOT IN (SELECT CD_COMPANY FROM covered)),
top AS (SELECT CD_COMPANY, max(CAMPAIGN) AS CAMPAIGN FROM m GROUP BY CD_COMPANY)
SELECT 'FLEET' AS SOURCE_TABLE, CD_COMPANY AS SUBSIDIARY_CODE, CD_CONTRACT AS CONTRACT_NUMBER,
       KEY_CONTRACT, DATE_FROM AS SNAPSHOT_PERIOD, AVG_PRICE_VEHICLE AS PRICE_VEHICLE_AM_LOC
FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'
UNION ALL
SELECT 'FLEET_CSV', m.CD_COMPANY, m.CD_CONTRACT, m.CD_COMPANY || '_' || m.CD_CONTRACT,
       m.DATE_SNAPSHOT, m.AVG_PRICE_VEHICLE
FROM m JOIN top ON m.CD_COMPANY = top.CD_COMPANY AND m.CAMPAIGN = top.CAMPAIGN
UNION ALL
SELECT 'ORDER', CD_COMPANY, CD_CONTRACT, KEY_CONTRACT,
       CAST(date_trunc('month', CAST(DATE_INS AS DATE)) AS DATE) - 1, AVG_PRICE_VEHICLE
FROM lease_orders
UNION ALL
SELECT 'UCS_AGG', CD_COMPANY, CD_CONTRACT, KEY_CONTRACT, MONTH_REPORTED_TO_PALBS, AVG_PRICE_VEHICLE
FROM (SELECT DISTINCT * FROM used_car_sales)
