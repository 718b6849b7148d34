-- Contracts and euro vehicle value per subsidiary and source (fleet, manual, stock).
WITH fleet AS (SELECT * FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'),
covered AS (SELECT DISTINCT CD_COMPANY FROM fleet WHERE CD_COMPANY IS NOT NULL),
m AS (SELECT * FROM fleet_manual WHERE CD_COMPANY IS NOT NULL AND CAMPAIGN IS NOT NULL
        AND CD_COMPANY NOT IN (SELECT CD_COMPANY FROM covered)),
top AS (SELECT CD_COMPANY, max(CAMPAIGN) AS c FROM m GROUP BY 1),
reported AS (
  SELECT 'FLEET' AS src, CD_COMPANY AS sub, KEY_CONTRACT AS k, AVG_PRICE_VEHICLE AS price,
         CD_CURRENCY AS ccy FROM fleet
  UNION ALL SELECT 'FLEET_CSV', m.CD_COMPANY, m.CD_COMPANY || '_' || m.CD_CONTRACT,
         m.AVG_PRICE_VEHICLE, m.CD_CURRENCY
  FROM m JOIN top ON m.CD_COMPANY = top.CD_COMPANY AND m.CAMPAIGN = top.c),
stock AS (
  SELECT 'STOCK' AS src, c.subsidiaryCode AS sub, c.subsidiaryCode || '_' || c.contractCode AS k,
         v.vehPriceWoOLWoVATAmount AS price, v.vehPriceWOLCurrency AS ccy
  FROM contract_master c
  LEFT JOIN vehicle_master v ON v.subsidiaryCode = c.subsidiaryCode AND v.vehicleCode = c.vehicleCode
  WHERE c.contractDateTermination IS NULL),
all_rows AS (
  SELECT * FROM reported
  UNION ALL SELECT * FROM stock WHERE k IS NULL OR k NOT IN (SELECT k FROM reported WHERE k IS NOT NULL)),
d AS (SELECT * FROM fx_rates WHERE VALIDITYDATE IS NOT NULL),
rtop AS (SELECT CURRENCYCODE, max(VALIDITYDATE) AS vd FROM d GROUP BY 1),
r AS (SELECT rtop.CURRENCYCODE AS ccy, max(d.AVGRATE) AS rate
      FROM rtop JOIN d ON d.CURRENCYCODE = rtop.CURRENCYCODE AND d.VALIDITYDATE = rtop.vd GROUP BY 1)
SELECT a.sub AS subsidiary, a.src AS source, count(*) AS contracts,
       sum(CASE WHEN a.ccy IS NULL OR a.ccy = 'EUR' THEN a.price
                ELSE a.price / CASE WHEN r.rate IS NULL OR r.rate = 0 THEN 1 ELSE r.rate END END) AS vehicle_value_eur
FROM all_rows a LEFT JOIN r ON r.ccy = a.ccy
GROUP BY a.sub, a.src
