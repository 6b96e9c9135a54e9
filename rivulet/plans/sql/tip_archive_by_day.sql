-- Each record with its UTC receive day as yyyyMMdd.
WITH records AS (
    SELECT "partition", "offset", "timestamp", key, value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy_no
        FROM tip_log
    )
    WHERE copy_no = 1
)
SELECT "partition", "offset", key, value, "timestamp",
    strftime(timezone('UTC', "timestamp"), '%Y%m%d') AS day
FROM records
