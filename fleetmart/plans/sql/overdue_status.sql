-- Overdue flag and days, supplied values kept.
SELECT CD_COMPANY, CD_CONTRACT, CD_DAY_RETURN,
       coalesce(ISOVERDUE, CASE WHEN CD_DAY_RETURN < DATE '2025-12-02' THEN 'Y' ELSE 'N' END) AS OVERDUE_FLAG,
       coalesce(AVG_OVERDUE_DAYS, greatest(CAST(DATE '2025-12-02' - CD_DAY_RETURN AS BIGINT), 0), 0) AS OVERDUE_DAYS_CURRENT
FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'
