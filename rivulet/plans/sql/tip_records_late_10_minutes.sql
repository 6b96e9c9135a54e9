-- Records more than 10 minutes behind the greatest timestamp of lower offsets.
WITH records AS (
    SELECT "partition", "offset", "timestamp", key, value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy_no
        FROM tip_log
    )
    WHERE copy_no = 1
),
progress AS (
    SELECT *, max("timestamp") OVER (
        PARTITION BY "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
    FROM records
)
SELECT "partition", "offset", "timestamp", epoch_us(ahead) - epoch_us("timestamp") AS behind_us
FROM progress
WHERE epoch_us(ahead) - epoch_us("timestamp") > 600000000
