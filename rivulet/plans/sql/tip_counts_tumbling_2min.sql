-- Records per 2-minute window.
WITH records AS (
    SELECT "partition", "offset", "timestamp", key, value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy_no
        FROM tip_log
    )
    WHERE copy_no = 1
)
SELECT to_timestamp((epoch_us("timestamp") // 120000000 - 0) * 120) AS window_start,
    to_timestamp((epoch_us("timestamp") // 120000000 - 0) * 120) + INTERVAL 2 MINUTE AS window_end,
    count(*) AS count
FROM records
GROUP BY 1, 2
