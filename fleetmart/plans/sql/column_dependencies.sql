WITH numbered AS MATERIALIZED (
  SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30')
),
texts AS (SELECT id, CAST(COLUMNS(* EXCLUDE (id)) AS VARCHAR) FROM numbered),
cells AS MATERIALIZED (UNPIVOT texts ON COLUMNS(* EXCLUDE (id)) INTO NAME name VALUE value),
counts AS MATERIALIZED (
  SELECT a.name AS determinant, b.name AS dependent, a.value AS value, b.value AS other, count(*) AS n
  FROM cells a JOIN cells b ON a.id = b.id AND a.name <> b.name
  GROUP BY ALL
),
by_value AS (SELECT determinant, dependent, value, sum(n) AS n, max(n) AS most FROM counts GROUP BY ALL),
by_other AS (SELECT determinant, dependent, other, sum(n) AS n FROM counts GROUP BY ALL),
commonest AS (SELECT determinant, dependent, max(n) AS most FROM by_other GROUP BY ALL),
pairs AS (
  SELECT determinant, dependent, sum(n) AS rows, count(*) AS determinant_values, sum(n - most) AS exceptions
  FROM by_value GROUP BY ALL
)
SELECT determinant, dependent, CAST(rows AS BIGINT) AS rows, determinant_values, CAST(exceptions AS BIGINT) AS exceptions,
       CAST(rows - most AS BIGINT) AS varied
FROM pairs JOIN commonest USING (determinant, dependent)
WHERE rows >= 2 * determinant_values AND rows > most AND 100 * exceptions <= 5 * (rows - most)
