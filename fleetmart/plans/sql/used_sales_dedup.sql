-- Rows, distinct rows and repeats of the used-car sales feed per subsidiary.
WITH a AS (SELECT CD_COMPANY, count(*) AS rows FROM used_car_sales GROUP BY CD_COMPANY),
d AS (SELECT CD_COMPANY, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM used_car_sales) GROUP BY CD_COMPANY)
SELECT a.CD_COMPANY, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS repeated_rows
FROM a JOIN d ON a.CD_COMPANY IS NOT DISTINCT FROM d.CD_COMPANY
