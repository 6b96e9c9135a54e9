-- Distinct users and records per 2-minute window.
WITH records AS (
    SELECT "partition", "offset", "timestamp", key, value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy_no
        FROM tip_log
    )
    WHERE copy_no = 1
),
objects AS (
    SELECT *,
        CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
             THEN decode(value)::JSON END AS body
    FROM records
),
tips AS (
    SELECT "partition", "offset", "timestamp",
        body ->> 'user_id' AS user_id,
        body ->> 'business_id' AS business_id,
        body ->> 'text' AS text,
        body ->> 'date' AS date,
        CASE WHEN json_type(body -> 'compliment_count') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(body ->> 'compliment_count' AS INTEGER) END AS compliment_count
    FROM objects
)
SELECT to_timestamp((epoch_us("timestamp") // 120000000 - 0) * 120) AS window_start,
    to_timestamp((epoch_us("timestamp") // 120000000 - 0) * 120) + INTERVAL 2 MINUTE AS window_end,
    count(DISTINCT user_id) AS users,
    count(*) AS records
FROM tips
GROUP BY 1, 2
