-- Sold cars of both back offices in euro at the newest rate known on the sale date.
WITH sales AS (
    SELECT 'UCS_AGG' AS SOURCE_TABLE, CD_COMPANY, CD_CONTRACT AS CONTRACT_NUMBER, USED_CAR_SALE_DATE, CD_CURRENCY,
           USED_CAR_SALE_AMOUNT, NET_BOOK_VALUE, UCS_RESULT
    FROM (SELECT DISTINCT * EXCLUDE (DATE_REFRESH) FROM used_car_sales
          WHERE CAR_SOLD_Y_N = 'Y' AND USED_CAR_SALE_DATE IS NOT NULL)
    UNION ALL
    SELECT 'UCS_AGG_LP', CD_COMPANY, CONTRACT_NUMBER, USED_CAR_SALE_DATE, CURRENCY, USED_CAR_SALE_AMOUNT, NET_BOOK_VALUE, UCS_RESULT
    FROM (SELECT DISTINCT * FROM used_car_sales_secondary
          WHERE CAR_SOLD_Y_N = 'Y' AND USED_CAR_SALE_DATE IS NOT NULL)),
rates AS (
    SELECT CURRENCYCODE, VALIDITYDATE, max(AVGRATE) AS rate FROM fx_rates
    WHERE AVGRATE IS NOT NULL AND VALIDITYDATE IS NOT NULL GROUP BY 1, 2),
rated AS (
    SELECT s.*, (SELECT max(VALIDITYDATE) FROM rates r WHERE r.CURRENCYCODE = s.CD_CURRENCY
                 AND r.VALIDITYDATE <= s.USED_CAR_SALE_DATE) AS RATE_DATE
    FROM sales s),
valued AS (
    SELECT rated.*, coalesce(nullif(rate, 0), 1) AS EXCHANGE_RATE, coalesce(rate, 0) = 0 AS missing
    FROM rated LEFT JOIN rates ON CURRENCYCODE = CD_CURRENCY AND VALIDITYDATE = RATE_DATE)
SELECT SOURCE_TABLE, CD_COMPANY, CONTRACT_NUMBER, USED_CAR_SALE_DATE, CD_CURRENCY, RATE_DATE, EXCHANGE_RATE,
       missing AND CD_CURRENCY IS DISTINCT FROM 'EUR' AS RATE_DEFAULTED,
       CASE WHEN coalesce(CD_CURRENCY, 'EUR') = 'EUR' THEN USED_CAR_SALE_AMOUNT ELSE USED_CAR_SALE_AMOUNT / EXCHANGE_RATE END AS SALE_AM_EUR,
       CASE WHEN coalesce(CD_CURRENCY, 'EUR') = 'EUR' THEN NET_BOOK_VALUE ELSE NET_BOOK_VALUE / EXCHANGE_RATE END AS BOOK_VALUE_AM_EUR,
       CASE WHEN coalesce(CD_CURRENCY, 'EUR') = 'EUR' THEN UCS_RESULT ELSE UCS_RESULT / EXCHANGE_RATE END AS RESULT_AM_EUR
FROM valued
