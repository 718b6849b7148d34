-- Rate at each currency's newest validity date (greatest rate on ties).
WITH d AS (SELECT * FROM fx_rates WHERE VALIDITYDATE IS NOT NULL AND CURRENCYCODE IS NOT NULL),
top AS (SELECT CURRENCYCODE, max(VALIDITYDATE) AS VALIDITYDATE FROM d GROUP BY 1)
SELECT top.CURRENCYCODE, top.VALIDITYDATE, max(d.AVGRATE) AS AVGRATE
FROM top JOIN d ON d.CURRENCYCODE = top.CURRENCYCODE AND d.VALIDITYDATE = top.VALIDITYDATE
GROUP BY 1, 2
