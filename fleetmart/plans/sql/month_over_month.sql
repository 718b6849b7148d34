-- Contract changes between the October and November reports.
WITH o AS (SELECT DISTINCT * FROM fleet_auto
           WHERE DATE_FROM = DATE '2025-10-31' AND CD_COMPANY IS NOT NULL AND CD_CONTRACT IS NOT NULL),
n AS (SELECT DISTINCT * FROM fleet_auto
      WHERE DATE_FROM = DATE '2025-11-30' AND CD_COMPANY IS NOT NULL AND CD_CONTRACT IS NOT NULL),
oc AS (SELECT CD_COMPANY, CD_CONTRACT, count(*) AS n, min(AVG_PRICE_VEHICLE) AS p, min(CONTRACTUAL_KM) AS k,
              min(CONTRACT_DURATION) AS d, min(HOLDING_CONTRACT_STATUS) AS s FROM o GROUP BY 1, 2),
nc AS (SELECT CD_COMPANY, CD_CONTRACT, count(*) AS n, min(AVG_PRICE_VEHICLE) AS p, min(CONTRACTUAL_KM) AS k,
              min(CONTRACT_DURATION) AS d, min(HOLDING_CONTRACT_STATUS) AS s FROM n GROUP BY 1, 2),
j AS (SELECT coalesce(oc.CD_COMPANY, nc.CD_COMPANY) AS CD_COMPANY, coalesce(oc.CD_CONTRACT, nc.CD_CONTRACT) AS CD_CONTRACT,
             oc.n AS on_, nc.n AS nn, oc.p AS op, nc.p AS np, oc.k AS ok, nc.k AS nk, oc.d AS od, nc.d AS nd, oc.s AS os, nc.s AS ns
      FROM oc FULL JOIN nc ON oc.CD_COMPANY = nc.CD_COMPANY AND oc.CD_CONTRACT = nc.CD_CONTRACT)
SELECT CD_COMPANY, CD_CONTRACT,
       CASE WHEN on_ > 1 OR nn > 1 THEN 'ambiguous' WHEN on_ IS NULL THEN 'added' WHEN nn IS NULL THEN 'removed'
            WHEN op IS DISTINCT FROM np OR ok IS DISTINCT FROM nk OR od IS DISTINCT FROM nd OR os IS DISTINCT FROM ns THEN 'changed'
            ELSE 'unchanged' END AS change,
       CASE WHEN coalesce(on_ > 1 OR nn > 1, false) THEN NULL ELSE np - op END AS price_delta,
       CASE WHEN coalesce(on_ > 1 OR nn > 1, false) THEN NULL ELSE nk - ok END AS km_delta
FROM j
