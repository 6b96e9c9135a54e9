-- Even event ids, multiples of ten labelled jubilee.
SELECT timezone('UTC', min(ts)) AS "timestamp", event_id AS value,
    CASE WHEN event_id % 10 = 0 THEN 'jubilee' ELSE 'not yet' END AS my_value
FROM events
WHERE event_id % 2 = 0
GROUP BY event_id
