-- Subsidiaries due on 2025-12-02 by refresh wave and working-day number.
WITH days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-12-01', DATE '2025-12-02', INTERVAL 1 DAY) g(d)),
hol AS (SELECT DISTINCT country, holiday FROM holidays),
s AS (SELECT * FROM subsidiaries WHERE ISO_COUNTRY_CODE IS NOT NULL),
cal AS (
  SELECT s.subsidiaryCode, days.date,
         isodow(days.date) < 6 AND NOT EXISTS (SELECT 1 FROM hol h WHERE h.country = s.ISO_COUNTRY_CODE AND h.holiday = days.date) AS w
  FROM s, days),
num AS (SELECT subsidiaryCode, CAST(sum(CAST(w AS INTEGER)) AS INTEGER) AS n,
               bool_or(w AND date = DATE '2025-12-02') AS working
        FROM cal GROUP BY subsidiaryCode)
SELECT s.subsidiaryCode, s.ISO_COUNTRY_CODE, s.REFRESH_WAVE, num.n AS working_day
FROM s JOIN num ON num.subsidiaryCode = s.subsidiaryCode
WHERE num.working AND num.n = s.REFRESH_WAVE
