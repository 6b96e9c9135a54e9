-- Each tips record with the day it arrived on and the dataset it belongs to: rejected if it can't be
-- used or its tip has no date, else recent (at most 2000 days old on arrival) or old.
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
arrived AS (
    SELECT *, CAST(max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset") AS DATE) AS arrival_day
    FROM tips
),
usable AS (
    SELECT "partition", "offset" FROM objects WHERE json_type(body, '$.user_id') = 'VARCHAR'
),
dated AS (
    SELECT *, CASE
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS DATE)
        END AS tip_date
    FROM arrived
)
SELECT "partition", "offset", arrival_day,
    CASE
        WHEN tip_date IS NULL OR ("partition", "offset") NOT IN (SELECT ("partition", "offset") FROM usable) THEN 'rejected'
        WHEN arrival_day - tip_date <= 2000 THEN 'recent'
        ELSE 'old'
    END AS dataset,
    user_id, text, date
FROM dated
