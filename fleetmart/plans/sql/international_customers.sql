-- Customers that lease in two countries or more.
WITH fleet AS (
    SELECT CD_COMPANY, CD_CONTRACT, THA_NORMALIZED_NAME FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'
    UNION ALL
    SELECT CD_COMPANY, CD_CONTRACT, THA_NORMALIZED_NAME
    FROM (SELECT *, max(CAMPAIGN) OVER (PARTITION BY CD_COMPANY) AS newest FROM fleet_manual)
    WHERE CD_COMPANY IS NOT NULL AND CAMPAIGN = newest
      AND CD_COMPANY NOT IN (SELECT CD_COMPANY FROM fleet_auto WHERE DATE_FROM = DATE '2025-11-30'))
SELECT upper(trim(THA_NORMALIZED_NAME, ' ')) AS customer,
       list_sort(list(DISTINCT ISO_COUNTRY_CODE) FILTER (WHERE ISO_COUNTRY_CODE IS NOT NULL)) AS countries,
       count(DISTINCT CD_COMPANY) AS subsidiaries, count(DISTINCT (CD_COMPANY, rtrim(CD_CONTRACT, ' '))) AS contracts
FROM fleet LEFT JOIN subsidiaries ON subsidiaryCode = CD_COMPANY
WHERE trim(THA_NORMALIZED_NAME, ' ') <> ''
GROUP BY 1 HAVING count(DISTINCT ISO_COUNTRY_CODE) >= 2
