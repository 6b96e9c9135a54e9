-- Each tip as a JSON message; null fields omitted.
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
scored AS (SELECT *, round(CAST('0x' || substr(md5(concat_ws(':', "partition", "offset")), 1, 8) AS BIGINT)
            / 4294967296.0 * 100) AS random_number FROM tips)
SELECT "partition" AS source_partition, "offset" AS source_offset, CAST(NULL AS VARCHAR) AS key,
    '{' || concat_ws(',',
        CASE WHEN user_id IS NOT NULL THEN '"user_id":' || CAST(to_json(user_id) AS VARCHAR) END,
        CASE WHEN text IS NOT NULL THEN '"text":' || CAST(to_json(text) AS VARCHAR) END,
        CASE WHEN date IS NOT NULL THEN '"date":' || CAST(to_json(date) AS VARCHAR) END,
        CASE WHEN compliment_count IS NOT NULL THEN '"compliment_count":' || CAST(compliment_count AS VARCHAR) END,
        '"offset":' || CAST("offset" AS VARCHAR),
        '"random_number":' || CAST(CAST(random_number AS BIGINT) AS VARCHAR) || '.0'
    ) || '}' AS value
FROM scored
