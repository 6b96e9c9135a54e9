-- Records from each partition's lowest offset stamped 2024-03-08 or later.
WITH records AS (
    SELECT "partition", "offset", "timestamp", key, value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy_no
        FROM tip_log
    )
    WHERE copy_no = 1
),
positions AS (
    SELECT "partition",
        coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-03-08 00:00:00+00'), max("offset") + 1)
            AS start_offset
    FROM records
    GROUP BY "partition"
)
SELECT r."partition", r."offset", r."timestamp", decode(r.key) AS key, decode(r.value) AS value
FROM records r JOIN positions p USING ("partition")
WHERE r."offset" >= p.start_offset
