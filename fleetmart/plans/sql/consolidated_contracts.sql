-- One row per contract; each fact is the greatest value of the best source that has one.
WITH fleet AS (SELECT * FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'),
manual AS (
    SELECT * FROM (SELECT *, max(CAMPAIGN) OVER (PARTITION BY CD_COMPANY) AS newest FROM fleet_manual)
    WHERE CD_COMPANY IS NOT NULL AND CAMPAIGN = newest AND CD_COMPANY NOT IN (SELECT CD_COMPANY FROM fleet)),
facts AS (
    SELECT 1 AS rank, 'UCS_AGG' AS source, CD_COMPANY AS sub, CD_CONTRACT AS con, CONTRACT_START_DATE AS s,
           CONTRACT_RETURN_DATE AS r, DESC_GENERIC_MODEL AS m, NULL AS v FROM used_car_sales
    UNION ALL SELECT 2, 'UCS_AGG_LP', CD_COMPANY, CONTRACT_NUMBER, CONTRACT_START_DATE, CONTRACT_RETURN_DATE, GENERIC_MODEL, VIN
    FROM used_car_sales_secondary
    UNION ALL SELECT 3, 'FLEET', CD_COMPANY, CD_CONTRACT, CD_DAY_START, CD_DAY_RETURN, DESC_GENERIC_MODEL, VIN FROM fleet
    UNION ALL SELECT 4, 'FLEET_CSV', CD_COMPANY, CD_CONTRACT, CD_DAY_START, CD_DAY_RETURN, DESC_GENERIC_MODEL, NULL FROM manual
    UNION ALL SELECT 5, 'FLEET_LP', CD_COMPANY, CD_CONTRACT, CD_DAY_START, CD_DAY_RETURN, DESC_GENERIC_MODEL, VIN FROM fleet_secondary
    UNION ALL SELECT 6, 'ORDER', CD_COMPANY, CD_CONTRACT, CD_DAY_START, CD_DAY_RETURN, DESC_GENERIC_MODEL, VIN FROM lease_orders
    UNION ALL SELECT 7, 'STOCK', subsidiaryCode, contractCode, contractRealStartDate, contractDateForecastTermination, NULL, NULL
    FROM contract_master WHERE contractDateTermination IS NULL),
by_source AS (
    SELECT rtrim(sub, ' ') AS sub, rtrim(con, ' ') AS con, rank, source, max(s) AS s, max(r) AS r, max(m) AS m, max(v) AS v
    FROM facts GROUP BY ALL)
SELECT sub AS SUBSIDIARY_CODE, con AS CONTRACT_NUMBER, arg_min(source, rank) AS SOURCE_TABLE, list(source ORDER BY rank) AS sources,
       arg_min(s, rank) FILTER (s IS NOT NULL) AS START_DATE, arg_min(r, rank) FILTER (r IS NOT NULL) AS EST_RETURN_DATE,
       arg_min(m, rank) FILTER (m IS NOT NULL) AS MODEL_HOLDING, arg_min(v, rank) FILTER (v IS NOT NULL) AS VIN
FROM by_source GROUP BY 1, 2
