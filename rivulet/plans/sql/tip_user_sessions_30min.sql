-- Each user's tips in sessions parted by more than 30 minutes.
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
),
marked AS (
    SELECT user_id, "timestamp",
        coalesce("timestamp" - lag("timestamp") OVER one_user > INTERVAL 30 MINUTE, true) AS begins
    FROM tips WHERE user_id IS NOT NULL
    WINDOW one_user AS (PARTITION BY user_id ORDER BY "timestamp")
),
numbered AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY user_id ORDER BY "timestamp") AS session FROM marked
)
SELECT user_id, min("timestamp") AS first_tip, max("timestamp") AS last_tip, count(*) AS tips
FROM numbered
GROUP BY user_id, session
