-- Runs of unchanged tracked values per contract across monthly reports.
WITH r AS (SELECT DISTINCT CD_COMPANY, CD_CONTRACT, DATE_FROM, HOLDING_CONTRACT_STATUS, CONTRACTUAL_KM,
                  CONTRACT_DURATION, AVG_PRICE_VEHICLE, CD_DAY_RETURN
           FROM fleet_auto WHERE CD_COMPANY IS NOT NULL AND CD_CONTRACT IS NOT NULL AND DATE_FROM IS NOT NULL),
bad AS (SELECT DISTINCT CD_COMPANY, CD_CONTRACT FROM r GROUP BY CD_COMPANY, CD_CONTRACT, DATE_FROM HAVING count(*) > 1),
g AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.CD_COMPANY = r.CD_COMPANY AND bad.CD_CONTRACT = r.CD_CONTRACT)),
c AS (SELECT *, CASE WHEN lag(DATE_FROM) OVER w IS NULL THEN 1
                     WHEN (HOLDING_CONTRACT_STATUS, CONTRACTUAL_KM, CONTRACT_DURATION, AVG_PRICE_VEHICLE, CD_DAY_RETURN)
                          IS NOT DISTINCT FROM
                          (lag(HOLDING_CONTRACT_STATUS) OVER w, lag(CONTRACTUAL_KM) OVER w, lag(CONTRACT_DURATION) OVER w,
                           lag(AVG_PRICE_VEHICLE) OVER w, lag(CD_DAY_RETURN) OVER w) THEN 0 ELSE 1 END AS chg,
             max(DATE_FROM) OVER (PARTITION BY CD_COMPANY, CD_CONTRACT) AS last_p
      FROM g WINDOW w AS (PARTITION BY CD_COMPANY, CD_CONTRACT ORDER BY DATE_FROM)),
v AS (SELECT *, CAST(sum(chg) OVER (PARTITION BY CD_COMPANY, CD_CONTRACT ORDER BY DATE_FROM) AS INTEGER) AS version FROM c)
SELECT CD_COMPANY, CD_CONTRACT, version, min(DATE_FROM) AS valid_from, max(DATE_FROM) AS valid_to,
       any_value(HOLDING_CONTRACT_STATUS) AS HOLDING_CONTRACT_STATUS, any_value(CONTRACTUAL_KM) AS CONTRACTUAL_KM,
       any_value(CONTRACT_DURATION) AS CONTRACT_DURATION, any_value(AVG_PRICE_VEHICLE) AS AVG_PRICE_VEHICLE,
       any_value(CD_DAY_RETURN) AS CD_DAY_RETURN, bool_or(DATE_FROM = last_p) AS is_current
FROM v GROUP BY CD_COMPANY, CD_CONTRACT, version
