-- The exported fleet periods, every column unchanged.
SELECT * FROM fleet_auto WHERE DATE_FROM IN (DATE '2025-09-30', DATE '2025-10-31', DATE '2025-11-30')
