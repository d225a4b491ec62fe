-- One row per operation id whose copies are all identical (NULL equal to NULL).
WITH distinct_rows AS (SELECT DISTINCT * FROM operations),
clean AS (
    SELECT d.* FROM distinct_rows d
    JOIN (SELECT id_operation FROM distinct_rows GROUP BY 1 HAVING count(*) = 1) k USING (id_operation)
)
SELECT * FROM clean
