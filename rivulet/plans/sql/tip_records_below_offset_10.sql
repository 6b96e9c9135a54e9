-- Records below offset 10 of each partition, key and value as text.
WITH records AS (
    SELECT "partition", "offset", "timestamp", key, value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy_no
        FROM tip_log
    )
    WHERE copy_no = 1
)
SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value
FROM records
WHERE "offset" < 10
