-- Parsed tips of records that are JSON objects with a text user_id.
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
valid AS (
    SELECT "partition", "offset"
    FROM records
    WHERE octet_length(value) > 0 AND json_valid(decode(value))
      AND json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE 'null' END) = 'OBJECT'
      AND json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE 'null' END, '$.user_id') = 'VARCHAR'
)
SELECT t."partition", t."offset", user_id, business_id, text, date, compliment_count
FROM tips t JOIN valid v ON t."partition" = v."partition" AND t."offset" = v."offset"
