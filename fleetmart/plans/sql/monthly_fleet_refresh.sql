-- Outcome of the 2025-12-02 refresh per subsidiary.
WITH days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-12-01', DATE '2025-12-02', INTERVAL 1 DAY) g(d)),
hol AS (SELECT DISTINCT country, holiday FROM holidays),
cal AS (
  SELECT s.subsidiaryCode, days.date,
         isodow(days.date) < 6 AND NOT EXISTS (SELECT 1 FROM hol h WHERE h.country = s.ISO_COUNTRY_CODE AND h.holiday = days.date) AS w
  FROM subsidiaries s, days WHERE s.ISO_COUNTRY_CODE IS NOT NULL),
num AS (SELECT subsidiaryCode, CASE WHEN bool_or(w AND date = DATE '2025-12-02')
                                    THEN CAST(sum(CAST(w AS INTEGER)) AS INTEGER) END AS working_day
        FROM cal GROUP BY subsidiaryCode),
a AS (SELECT CD_COMPANY AS sub, max(DATE_FROM) AS auto FROM fleet_auto GROUP BY 1),
m AS (SELECT CD_COMPANY AS sub, max(DATE_SNAPSHOT) AS man FROM fleet_manual WHERE CAMPAIGN IS NOT NULL GROUP BY 1),
st AS (
  SELECT s.subsidiaryCode, s.REFRESH_WAVE AS wave, num.working_day,
         CASE WHEN a.auto IS NULL THEN m.man WHEN m.man IS NULL THEN a.auto ELSE greatest(a.auto, m.man) END AS period
  FROM subsidiaries s LEFT JOIN num ON num.subsidiaryCode = s.subsidiaryCode
  LEFT JOIN a ON a.sub = s.subsidiaryCode LEFT JOIN m ON m.sub = s.subsidiaryCode),
status AS (
  SELECT *, CASE WHEN working_day IS NULL OR working_day <> wave THEN 'skipped'
                 WHEN period >= DATE '2025-11-30' THEN 'refreshed' ELSE 'failed' END AS status,
            CASE WHEN working_day IS NULL OR working_day <> wave THEN 'not due'
                 WHEN period >= DATE '2025-11-30' THEN NULL
                 WHEN period IS NULL THEN 'missing' ELSE 'stale' END AS reason
  FROM st)
SELECT subsidiaryCode, wave, working_day, period, status, reason,
       CASE WHEN status = 'refreshed' THEN
         (SELECT count(*) FROM fleet_auto f WHERE f.CD_COMPANY = status.subsidiaryCode AND f.DATE_FROM = status.period)
       + (SELECT count(*) FROM fleet_manual f WHERE f.CD_COMPANY = status.subsidiaryCode AND f.DATE_SNAPSHOT = status.period AND f.CAMPAIGN IS NOT NULL)
       ELSE 0 END AS rows
FROM status
