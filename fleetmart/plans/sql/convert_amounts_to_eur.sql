-- November fleet amounts converted to euro.
WITH d AS (SELECT * FROM fx_rates WHERE VALIDITYDATE IS NOT NULL),
top AS (SELECT CURRENCYCODE, max(VALIDITYDATE) AS vd FROM d GROUP BY 1),
r AS (SELECT top.CURRENCYCODE AS ccy, max(d.AVGRATE) AS rate
      FROM top JOIN d ON d.CURRENCYCODE = top.CURRENCYCODE AND d.VALIDITYDATE = top.vd GROUP BY 1),
x AS (
  SELECT f.*, CASE WHEN r.rate IS NULL OR r.rate = 0 THEN 1.0 ELSE r.rate END AS EXCHANGE_RATE,
         (r.rate IS NULL OR r.rate = 0) AND (f.CD_CURRENCY IS NULL OR f.CD_CURRENCY <> 'EUR') AS dflt
  FROM fleet_auto f LEFT JOIN r ON r.ccy = f.CD_CURRENCY
  WHERE f.DATE_FROM = DATE '2025-11-30')
SELECT CD_COMPANY, CD_CONTRACT, CD_CURRENCY, CAST(EXCHANGE_RATE AS DOUBLE) AS EXCHANGE_RATE,
       coalesce(dflt, false) AS RATE_DEFAULTED,
       CASE WHEN CD_CURRENCY IS NULL OR CD_CURRENCY = 'EUR' THEN AVG_PRICE_VEHICLE ELSE AVG_PRICE_VEHICLE / EXCHANGE_RATE END AS PRICE_VEHICLE_AM_EUR,
       CASE WHEN CD_CURRENCY IS NULL OR CD_CURRENCY = 'EUR' THEN AVG_PRICE_OPTIONAL ELSE AVG_PRICE_OPTIONAL / EXCHANGE_RATE END AS PRICE_OPTIONAL_AM_EUR,
       CASE WHEN CD_CURRENCY IS NULL OR CD_CURRENCY = 'EUR' THEN RV_BASE_AMOUNT ELSE RV_BASE_AMOUNT / EXCHANGE_RATE END AS RV_BASE_AM_EUR
FROM x
