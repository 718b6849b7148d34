-- Late fleet rows per subsidiary and period.
SELECT CD_COMPANY, DATE_FROM, count(*) AS rows,
       count(*) FILTER (WHERE CAST(DATE_INS AS DATE) - DATE_FROM > 10) AS late_rows,
       CAST(max(CAST(DATE_INS AS DATE) - DATE_FROM) AS INTEGER) AS max_delay_days
FROM fleet_auto WHERE DATE_FROM IS NOT NULL GROUP BY 1, 2
