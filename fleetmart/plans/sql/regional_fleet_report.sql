-- The running fleet in total, by hub, country and subsidiary; each level is a query of its own.
WITH fleet AS (
    SELECT CD_COMPANY, CD_CONTRACT, THA_NORMALIZED_NAME, CD_CURRENCY, AVG_PRICE_VEHICLE FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'
    UNION ALL
    SELECT CD_COMPANY, CD_CONTRACT, THA_NORMALIZED_NAME, CD_CURRENCY, AVG_PRICE_VEHICLE
    FROM (SELECT *, max(CAMPAIGN) OVER (PARTITION BY CD_COMPANY) AS newest FROM fleet_manual)
    WHERE CD_COMPANY IS NOT NULL AND CAMPAIGN = newest
      AND CD_COMPANY NOT IN (SELECT CD_COMPANY FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30')),
rates AS (
    SELECT CURRENCYCODE, max(AVGRATE) AS rate
    FROM (SELECT *, max(VALIDITYDATE) OVER (PARTITION BY CURRENCYCODE) AS newest FROM fx_rates)
    WHERE VALIDITYDATE = newest GROUP BY 1),
valued AS (
    SELECT HUBCODE AS hub, ISO_COUNTRY_CODE AS country, CD_COMPANY AS company, rtrim(CD_CONTRACT, ' ') AS contract,
           nullif(upper(trim(THA_NORMALIZED_NAME, ' ')), '') AS customer,
           CASE WHEN coalesce(CD_CURRENCY, 'EUR') = 'EUR' THEN AVG_PRICE_VEHICLE
                ELSE AVG_PRICE_VEHICLE / coalesce(nullif(rate, 0), 1) END AS price
    FROM fleet LEFT JOIN subsidiaries ON subsidiaryCode = CD_COMPANY LEFT JOIN rates ON rates.CURRENCYCODE = CD_CURRENCY),
contracts AS (SELECT hub, country, company, contract, max(price) AS price FROM valued GROUP BY ALL),
levels AS (
    SELECT 'total' AS level, NULL AS hub, NULL AS country, NULL AS company, count(*) AS contracts, sum(price) AS price,
           (SELECT count(DISTINCT customer) FROM valued) AS customers
    FROM contracts HAVING count(*) > 0
    UNION ALL
    SELECT 'hub', hub, NULL, NULL, count(*), sum(price),
           (SELECT count(DISTINCT customer) FROM valued v WHERE v.hub IS NOT DISTINCT FROM c.hub)
    FROM contracts c GROUP BY hub
    UNION ALL
    SELECT 'country', hub, country, NULL, count(*), sum(price),
           (SELECT count(DISTINCT customer) FROM valued v WHERE v.hub IS NOT DISTINCT FROM c.hub AND v.country IS NOT DISTINCT FROM c.country)
    FROM contracts c GROUP BY hub, country
    UNION ALL
    SELECT 'subsidiary', hub, country, company, count(*), sum(price),
           (SELECT count(DISTINCT customer) FROM valued v WHERE v.company = c.company)
    FROM contracts c GROUP BY hub, country, company)
SELECT level, hub AS HUB_NAME, country AS COUNTRY_CODE_ISO, company AS CD_COMPANY, contracts, customers, price AS vehicle_value_eur
FROM levels
