-- Records that cannot be used, with the first reason.
WITH records AS (
    SELECT "partition", "offset", "timestamp", key, value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy_no
        FROM tip_log
    )
    WHERE copy_no = 1
),
prepared AS (
    SELECT *, decode(value) AS txt,
        CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE 'null' END AS safe_json
    FROM records
),
checked AS (
    SELECT "partition", "offset", txt AS value,
        CASE
            WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN json_type(safe_json) <> 'OBJECT' OR NOT json_valid(txt) THEN 'malformed'
            WHEN json_type(safe_json, '$.user_id') IS DISTINCT FROM 'VARCHAR' THEN 'no_user'
        END AS reason
    FROM prepared
)
SELECT * FROM checked WHERE reason IS NOT NULL
