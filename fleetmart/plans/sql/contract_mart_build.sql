-- Key, lookup and currency columns of the contract table as of 2025-12-02.
WITH fleet AS (SELECT * FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'),
covered AS (SELECT DISTINCT CD_COMPANY FROM fleet WHERE CD_COMPANY IS NOT NULL),
m AS (SELECT * FROM fleet_manual WHERE CD_COMPANY IS NOT NULL AND CAMPAIGN IS NOT NULL
        AND CD_COMPANY NOT IN (SELECT CD_COMPANY FROM covered)),
top AS (SELECT CD_COMPANY, max(CAMPAIGN) AS c FROM m GROUP BY 1),
manual AS (SELECT m.* FROM m JOIN top ON m.CD_COMPANY = top.CD_COMPANY AND m.CAMPAIGN = top.c),
reported AS (
  SELECT 'FLEET' AS src, CD_COMPANY AS sub, CD_CONTRACT AS con, KEY_CONTRACT AS k,
         DATE_FROM AS period, AVG_PRICE_VEHICLE AS price, CD_CURRENCY AS ccy FROM fleet
  UNION ALL SELECT 'FLEET_CSV', CD_COMPANY, CD_CONTRACT, CD_COMPANY || '_' || CD_CONTRACT,
         DATE_SNAPSHOT, AVG_PRICE_VEHICLE, CD_CURRENCY FROM manual
  UNION ALL SELECT 'ORDER', CD_COMPANY, CD_CONTRACT, KEY_CONTRACT,
         CAST(date_trunc('month', CAST(DATE_INS AS DATE)) AS DATE) - 1, AVG_PRICE_VEHICLE, CD_CURRENCY
         FROM lease_orders
  UNION ALL SELECT 'UCS_AGG', CD_COMPANY, CD_CONTRACT, KEY_CONTRACT, MONTH_REPORTED_TO_PALBS,
         AVG_PRICE_VEHICLE, CD_CURRENCY FROM (SELECT DISTINCT * FROM used_car_sales)),
stock AS (
  SELECT 'STOCK' AS src, c.subsidiaryCode AS sub, c.contractCode AS con,
         c.subsidiaryCode || '_' || c.contractCode AS k, c.insertDate AS period,
         v.vehPriceWoOLWoVATAmount AS price, v.vehPriceWOLCurrency AS ccy
  FROM contract_master c
  LEFT JOIN vehicle_master v ON v.subsidiaryCode = c.subsidiaryCode AND v.vehicleCode = c.vehicleCode
  WHERE c.contractDateTermination IS NULL),
all_rows AS (
  SELECT * FROM reported
  UNION ALL SELECT * FROM stock
  WHERE k IS NULL OR k NOT IN (SELECT k FROM reported WHERE k IS NOT NULL)),
acc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subsidiaryCode, contractCode
          ORDER BY cutOffDate DESC NULLS LAST, acquisitionCostAmount DESC NULLS LAST,
                   netBookValueAmount DESC NULLS LAST) AS rn
    FROM lease_accounting) WHERE rn = 1),
mil AS (
  SELECT subsidiaryCode AS s, vehicleDelivery_contractCode AS c, vehicleDelivery_vehicleCode AS v,
         avg(vehicleDelivery_vehicleMileageCurrent) AS km
  FROM mileage_readings GROUP BY 1, 2, 3),
d AS (SELECT * FROM fx_rates WHERE VALIDITYDATE IS NOT NULL),
rtop AS (SELECT CURRENCYCODE, max(VALIDITYDATE) AS vd FROM d GROUP BY 1),
r AS (SELECT rtop.CURRENCYCODE AS ccy, max(d.AVGRATE) AS rate
      FROM rtop JOIN d ON d.CURRENCYCODE = rtop.CURRENCYCODE AND d.VALIDITYDATE = rtop.vd GROUP BY 1),
e AS (
  SELECT a.*, c.vehicleCode AS VEHICLECODE, mil.km AS ACT_TOTAL_KM,
         acc.acquisitionCostAmount AS INVESTMENT_AM_LOC, s.HUBCODE AS HUB_NAME, r.rate
  FROM all_rows a
  LEFT JOIN contract_master c ON c.subsidiaryCode = a.sub AND c.contractCode = a.con
  LEFT JOIN vehicle_master v ON v.subsidiaryCode = a.sub AND v.vehicleCode = c.vehicleCode
  LEFT JOIN mil ON mil.s = a.sub AND mil.c = a.con AND mil.v = c.vehicleCode
  LEFT JOIN acc ON acc.subsidiaryCode = a.sub AND acc.contractCode = a.con
  LEFT JOIN subsidiaries s ON s.subsidiaryCode = a.sub
  LEFT JOIN r ON r.ccy = a.ccy)
SELECT src AS SOURCE_TABLE, sub AS SUBSIDIARY_CODE, con AS CONTRACT_NUMBER, k AS KEY_CONTRACT,
       period AS SNAPSHOT_PERIOD, VEHICLECODE,
       CAST(CASE WHEN rate IS NULL OR rate = 0 THEN 1 ELSE rate END AS DOUBLE) AS EXCHANGE_RATE,
       coalesce((rate IS NULL OR rate = 0) AND (ccy IS NULL OR ccy <> 'EUR'), false) AS RATE_DEFAULTED,
       price AS PRICE_VEHICLE_AM_LOC,
       CASE WHEN ccy IS NULL OR ccy = 'EUR' THEN price
            ELSE price / CASE WHEN rate IS NULL OR rate = 0 THEN 1 ELSE rate END END AS PRICE_VEHICLE_AM_EUR,
       ACT_TOTAL_KM, INVESTMENT_AM_LOC, HUB_NAME
FROM e
