-- Running master contracts (with vehicles) whose key no feed reports.
WITH covered AS (
  SELECT DISTINCT CD_COMPANY FROM fleet_auto
  WHERE DATE_FROM = DATE '2025-11-30' AND CD_COMPANY IS NOT NULL),
m AS (
  SELECT * FROM fleet_manual
  WHERE CD_COMPANY IS NOT NULL AND CAMPAIGN IS NOT NULL
    AND CD_COMPANY NOT IN (SELECT CD_COMPANY FROM covered)),
top AS (SELECT CD_COMPANY, max(CAMPAIGN) AS CAMPAIGN FROM m GROUP BY CD_COMPANY),
reported AS (
  SELECT KEY_CONTRACT AS k FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'
  UNION ALL SELECT KEY_CONTRACT FROM lease_orders
  UNION ALL SELECT KEY_CONTRACT FROM used_car_sales
  UNION ALL SELECT m.CD_COMPANY || '_' || m.CD_CONTRACT
            FROM m JOIN top ON m.CD_COMPANY = top.CD_COMPANY AND m.CAMPAIGN = top.CAMPAIGN),
cand AS (
  SELECT c.subsidiaryCode AS SUBSIDIARY_CODE, c.contractCode AS CONTRACT_NUMBER,
         c.subsidiaryCode || '_' || c.contractCode AS KEY_CONTRACT, c.vehicleCode AS VEHICLECODE
  FROM contract_master c
  LEFT JOIN vehicle_master v ON c.subsidiaryCode = v.subsidiaryCode AND c.vehicleCode = v.vehicleCode
  WHERE c.contractDateTermination IS NULL)
SELECT * FROM cand
WHERE KEY_CONTRACT IS NULL OR KEY_CONTRACT NOT IN (SELECT k FROM reported WHERE k IS NOT NULL)
