-- Automated feed rows with the first failing key rule.
SELECT CD_COMPANY, CD_CONTRACT, KEY_CONTRACT, DATE_FROM,
       CASE WHEN CD_COMPANY IS NULL OR CD_CONTRACT IS NULL THEN 'missing key'
            WHEN DATE_FROM IS NULL THEN 'missing period'
            WHEN KEY_CONTRACT IS NULL THEN 'missing key_contract'
            WHEN KEY_CONTRACT <> CD_COMPANY || '_' || CD_CONTRACT THEN 'key mismatch' END AS quarantine_reason
FROM fleet_auto
