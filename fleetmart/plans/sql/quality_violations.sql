-- Rule violations per subsidiary in the November automated report.
WITH f AS (SELECT *, count(*) OVER (PARTITION BY CD_COMPANY, CD_CONTRACT) AS n
           FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'),
v AS (
  SELECT CD_COMPANY, 'contract_present' AS rule, NOT coalesce(CD_CONTRACT IS NOT NULL, false) AS bad FROM f
  UNION ALL SELECT CD_COMPANY, 'key_consistent', NOT coalesce(KEY_CONTRACT = CD_COMPANY || '_' || CD_CONTRACT, false) FROM f
  UNION ALL SELECT CD_COMPANY, 'return_after_start', NOT coalesce(CD_DAY_RETURN > CD_DAY_START, false) FROM f
  UNION ALL SELECT CD_COMPANY, 'price_positive', NOT coalesce(AVG_PRICE_VEHICLE > 0, false) FROM f
  UNION ALL SELECT CD_COMPANY, 'key_unique', CD_COMPANY IS NULL OR CD_CONTRACT IS NULL OR n >= 2 FROM f)
SELECT CD_COMPANY, rule, count(*) AS rows, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS violations
FROM v GROUP BY CD_COMPANY, rule
