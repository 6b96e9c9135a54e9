-- Windows of records stamped before 2024-03-08 that end after the newest of these less a day.
WITH records AS (
    SELECT DISTINCT "partition", "offset", "timestamp" FROM tip_log WHERE "timestamp" < TIMESTAMPTZ '2024-03-08 00:00:00+00'
),
counts AS (
    SELECT time_bucket(INTERVAL 2 MINUTE, "timestamp") AS window_start, count(*) AS count FROM records GROUP BY 1
)
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, count
FROM counts
WHERE window_start + INTERVAL 2 MINUTE > (SELECT max("timestamp") FROM records) - INTERVAL 1 DAY
