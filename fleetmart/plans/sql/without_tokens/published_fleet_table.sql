-- The published fleet after all refresh waves of December, without the tokens of its plates.
WITH rows AS (
    SELECT 'FLEET' AS SOURCE_TABLE, CD_COMPANY, CD_CONTRACT, KEY_CONTRACT, DATE_FROM AS period, FUNDED_FLEET, CD_PLATE FROM fleet_auto
    UNION ALL
    SELECT 'FLEET_CSV', CD_COMPANY, CD_CONTRACT, CD_COMPANY || '_' || CD_CONTRACT, DATE_SNAPSHOT,
           CASE WHEN HOLDING_CONTRACT_TYPE IN ('FULL OPERATIONAL LEASING', 'FINANCIAL LEASE', 'POOL FLEET') THEN 'Y' ELSE 'N' END, CD_PLATE
    FROM fleet_manual WHERE CAMPAIGN IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-12-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
working AS (
    SELECT subsidiaryCode, REFRESH_WAVE, row_number() OVER (PARTITION BY subsidiaryCode ORDER BY d) AS n
    FROM subsidiaries JOIN days ON isodow(d) < 6
    WHERE ISO_COUNTRY_CODE IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM holidays h WHERE h.country = ISO_COUNTRY_CODE AND h.holiday = d)),
renewed AS (
    SELECT subsidiaryCode FROM working WHERE n = REFRESH_WAVE
      AND subsidiaryCode IN (SELECT CD_COMPANY FROM rows WHERE period = DATE '2025-11-30'))
SELECT SOURCE_TABLE, CD_COMPANY, CD_CONTRACT, KEY_CONTRACT, period AS SNAPSHOT_PERIOD, FUNDED_FLEET, 'MASKED' AS ACCOUNT_NAME,
       CD_PLATE IS NULL AS CD_PLATE
FROM rows JOIN subsidiaries ON subsidiaryCode = CD_COMPANY
WHERE period = CASE WHEN subsidiaryCode IN (SELECT subsidiaryCode FROM renewed) THEN DATE '2025-11-30' ELSE DATE '2025-10-31' END
