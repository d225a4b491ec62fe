-- Ledger rows with 2026-10-05 14:00:00 <= dt <= 2026-10-20 14:00:00.
SELECT * FROM operations
WHERE dt BETWEEN TIMESTAMP '2026-10-05 14:00:00' AND TIMESTAMP '2026-10-20 14:00:00'
