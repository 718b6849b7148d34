-- Working days of every subsidiary country, numbered within each month.
WITH countries AS (SELECT DISTINCT ISO_COUNTRY_CODE AS country FROM subsidiaries WHERE ISO_COUNTRY_CODE IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-11-01', DATE '2026-01-31', INTERVAL 1 DAY) g(d)),
hol AS (SELECT DISTINCT country, holiday FROM holidays),
cal AS (
  SELECT c.country, days.date,
         isodow(days.date) < 6 AND NOT EXISTS (SELECT 1 FROM hol h WHERE h.country = c.country AND h.holiday = days.date) AS is_working
  FROM countries c, days)
SELECT country, date, is_working,
       CASE WHEN is_working THEN CAST(sum(CAST(is_working AS INTEGER)) OVER (
            PARTITION BY country, date_trunc('month', date) ORDER BY date) AS INTEGER) END AS working_day
FROM cal
