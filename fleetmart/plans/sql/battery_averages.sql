-- Battery averages over current rows.
SELECT dataHeader_subsidiaryCode, jatocode,
       avg(vehiclebatterycapacity) AS BATTERY_CAPACITY_NOMINAL,
       avg(vehicleelectricrange) AS BATTERY_RANGE
FROM battery_specs WHERE dataHeader_current
GROUP BY dataHeader_subsidiaryCode, jatocode
