-- Master contracts not terminated or terminated by 2024.
SELECT subsidiaryCode, contractCode, contractDateTermination FROM contract_master
WHERE contractDateTermination IS NULL OR year(contractDateTermination) <= 2024
