-- Expected returns per subsidiary and month over the next twelve months.
WITH f AS (SELECT DISTINCT * FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30')
SELECT CD_COMPANY, CAST(date_trunc('month', CD_DAY_RETURN) AS DATE) AS return_month,
       count(DISTINCT CD_CONTRACT) AS returning_contracts, sum(RV_BASE_AMOUNT) AS rv_local
FROM f WHERE CD_DAY_RETURN BETWEEN DATE '2025-12-01' AND DATE '2026-11-30'
GROUP BY 1, 2
