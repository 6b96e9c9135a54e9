-- Tip age in days and calendar years as of 2024-03-15.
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
dated AS (SELECT *, CASE
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS DATE)
        END AS tip_date FROM tips)
SELECT "partition", "offset", user_id, text, date,
    CAST(DATE '2024-03-15' - tip_date AS INTEGER) AS diff_days,
    CAST(2024 - year(tip_date) AS INTEGER) AS diff_years
FROM dated
