-- The ten businesses with the most tips on each UTC day.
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
counts AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, business_id, count(*) AS tips
    FROM tips WHERE business_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY tips DESC, business_id) AS INTEGER) AS rank,
    business_id, tips
FROM counts
QUALIFY rank <= 10
