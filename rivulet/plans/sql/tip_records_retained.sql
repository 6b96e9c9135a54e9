-- Records within 1,000,000,000 ms before 2024-03-15 00:00 UTC.
WITH records AS (
    SELECT "partition", "offset", "timestamp", key, value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy_no
        FROM tip_log
    )
    WHERE copy_no = 1
)
SELECT "partition", "offset", "timestamp"
FROM records
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-15 00:00:00+00' - to_milliseconds(1000000000)
