-- Five most leased generic models per subsidiary.
WITH f AS (SELECT DISTINCT * FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'),
c AS (SELECT CD_COMPANY, DESC_GENERIC_MODEL AS model, count(DISTINCT CD_CONTRACT) AS contracts
      FROM f WHERE CD_COMPANY IS NOT NULL AND DESC_GENERIC_MODEL IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY CD_COMPANY ORDER BY contracts DESC, model ASC) AS INTEGER) AS rank FROM c)
SELECT CD_COMPANY, rank, model, contracts FROM r WHERE rank <= 5
