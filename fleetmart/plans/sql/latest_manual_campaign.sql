-- Newest manual campaign per subsidiary.
WITH m AS (SELECT * FROM fleet_manual WHERE CD_COMPANY IS NOT NULL AND CAMPAIGN IS NOT NULL),
top AS (SELECT CD_COMPANY, max(CAMPAIGN) AS CAMPAIGN FROM m GROUP BY CD_COMPANY)
SELECT m.CD_COMPANY, top.CAMPAIGN, count(*) AS campaign_rows, max(m.DATE_SNAPSHOT) AS DATE_SNAPSHOT
FROM m JOIN top ON m.CD_COMPANY = top.CD_COMPANY AND m.CAMPAIGN = top.CAMPAIGN
GROUP BY m.CD_COMPANY, top.CAMPAIGN
