-- Residual-value exposure in euro per subsidiary and year of scheduled return.
WITH f AS (SELECT DISTINCT * FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'),
d AS (SELECT * FROM fx_rates WHERE VALIDITYDATE IS NOT NULL),
top AS (SELECT CURRENCYCODE, max(VALIDITYDATE) AS vd FROM d GROUP BY 1),
r AS (SELECT top.CURRENCYCODE AS ccy, max(d.AVGRATE) AS rate
      FROM top JOIN d ON d.CURRENCYCODE = top.CURRENCYCODE AND d.VALIDITYDATE = top.vd GROUP BY 1)
SELECT f.CD_COMPANY, CAST(year(f.CD_DAY_RETURN) AS INTEGER) AS return_year,
       count(DISTINCT f.CD_CONTRACT) AS contracts,
       sum(CASE WHEN f.CD_CURRENCY IS NULL OR f.CD_CURRENCY = 'EUR' THEN f.RV_BASE_AMOUNT
                ELSE f.RV_BASE_AMOUNT / CASE WHEN r.rate IS NULL OR r.rate = 0 THEN 1 ELSE r.rate END END) AS rv_eur
FROM f LEFT JOIN r ON r.ccy = f.CD_CURRENCY
GROUP BY 1, 2
