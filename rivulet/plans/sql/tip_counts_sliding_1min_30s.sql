-- Records per 1-minute window sliding by 30 seconds.
WITH records AS (
    SELECT "partition", "offset", "timestamp", key, value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy_no
        FROM tip_log
    )
    WHERE copy_no = 1
),
shifts AS (SELECT range AS i FROM range(2))
SELECT to_timestamp((epoch_us("timestamp") // 30000000 - i) * 30) AS window_start,
    to_timestamp((epoch_us("timestamp") // 30000000 - i) * 30) + INTERVAL 1 MINUTE AS window_end,
    count(*) AS count
FROM records, shifts
GROUP BY 1, 2
