-- The December 2025 date of each subsidiary's refresh wave in its country.
WITH countries AS (SELECT DISTINCT ISO_COUNTRY_CODE AS country FROM subsidiaries WHERE ISO_COUNTRY_CODE IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-12-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)),
hol AS (SELECT DISTINCT country, holiday FROM holidays),
cal AS (SELECT c.country, days.date FROM countries c, days
        WHERE isodow(days.date) < 6 AND NOT EXISTS (SELECT 1 FROM hol h WHERE h.country = c.country AND h.holiday = days.date)),
num AS (SELECT country, date, CAST(row_number() OVER (PARTITION BY country ORDER BY date) AS INTEGER) AS wd FROM cal)
SELECT s.subsidiaryCode, s.ISO_COUNTRY_CODE, s.REFRESH_WAVE, num.date AS refresh_date
FROM subsidiaries s LEFT JOIN num ON num.country = s.ISO_COUNTRY_CODE AND num.wd = s.REFRESH_WAVE
