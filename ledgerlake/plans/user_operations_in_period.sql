-- User 1's ledger rows in the default period.
SELECT * FROM operations
WHERE id_user = 1
  AND dt BETWEEN TIMESTAMP '2026-10-05 14:00:00' AND TIMESTAMP '2026-10-20 14:00:00'
