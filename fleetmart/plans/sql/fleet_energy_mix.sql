-- Share of contracts by fuel type per subsidiary, with mean CO2.
WITH f AS (SELECT DISTINCT * FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'),
t AS (SELECT CD_COMPANY, count(DISTINCT CD_CONTRACT) AS total FROM f GROUP BY 1)
SELECT f.CD_COMPANY, f.DESC_FUELTYPE, count(DISTINCT f.CD_CONTRACT) AS contracts,
       CASE WHEN max(t.total) = 0 THEN NULL ELSE CAST(count(DISTINCT f.CD_CONTRACT) AS DOUBLE) / max(t.total) END AS share,
       avg(f.CO2_EMISSIONS) AS mean_co2
FROM f JOIN t ON t.CD_COMPANY IS NOT DISTINCT FROM f.CD_COMPANY
GROUP BY 1, 2
