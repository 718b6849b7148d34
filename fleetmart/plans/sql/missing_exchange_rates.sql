-- Feed currencies with no usable euro rate.
WITH used AS (
  SELECT CD_CURRENCY FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'
  UNION ALL SELECT CD_CURRENCY FROM fleet_manual
  UNION ALL SELECT CD_CURRENCY FROM lease_orders
  UNION ALL SELECT CD_CURRENCY FROM used_car_sales),
d AS (SELECT * FROM fx_rates WHERE VALIDITYDATE IS NOT NULL),
top AS (SELECT CURRENCYCODE, max(VALIDITYDATE) AS vd FROM d GROUP BY 1),
r AS (SELECT top.CURRENCYCODE AS ccy, max(d.AVGRATE) AS rate
      FROM top JOIN d ON d.CURRENCYCODE = top.CURRENCYCODE AND d.VALIDITYDATE = top.vd GROUP BY 1)
SELECT u.CD_CURRENCY, count(*) AS rows
FROM used u LEFT JOIN r ON r.ccy = u.CD_CURRENCY
WHERE (r.rate IS NULL OR r.rate = 0) AND (u.CD_CURRENCY IS NULL OR u.CD_CURRENCY <> 'EUR')
GROUP BY u.CD_CURRENCY
