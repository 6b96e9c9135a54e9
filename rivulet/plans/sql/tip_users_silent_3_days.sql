-- Tips that their user sent no other after for 3 days, if that time ended a day before the newest record.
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
following AS (
    SELECT user_id, "timestamp" AS last_tip,
        lead("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS next_tip
    FROM (SELECT DISTINCT user_id, "timestamp" FROM tips WHERE user_id IS NOT NULL)
)
SELECT user_id, last_tip, last_tip + INTERVAL 3 DAY AS silent_at
FROM following
WHERE (next_tip IS NULL OR next_tip > last_tip + INTERVAL 3 DAY)
    AND last_tip + INTERVAL 3 DAY <= (SELECT max("timestamp") FROM tip_log) - INTERVAL 1 DAY
