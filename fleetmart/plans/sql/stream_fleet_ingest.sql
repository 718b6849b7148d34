-- Per-subsidiary period counts of valid fleet rows (as one batch).
SELECT CD_COMPANY, DATE_FROM, count(*) AS rows, count(DISTINCT CD_CONTRACT) AS contracts
FROM fleet_auto
WHERE CD_COMPANY IS NOT NULL AND CD_CONTRACT IS NOT NULL AND DATE_FROM IS NOT NULL
GROUP BY 1, 2
