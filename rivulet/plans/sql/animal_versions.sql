-- Every version of each animal row, with the writes that began and ended it.
WITH writes AS (
    SELECT id, seq, op, any_value(written) AS written, any_value(name) AS name, any_value(size) AS size
    FROM animal_mutations
    WHERE id IS NOT NULL
    GROUP BY id, seq, op
),
lives AS (
    SELECT *, count(*) FILTER (WHERE op = 'delete') OVER (PARTITION BY id ORDER BY seq) AS life FROM writes
),
states AS (
    SELECT id, seq, op = 'upsert' AS live,
        last_value(CASE WHEN op = 'upsert' AND list_contains(written, 'name') THEN {'v': name} END IGNORE NULLS)
            OVER one_life AS name_put,
        last_value(CASE WHEN op = 'upsert' AND list_contains(written, 'size') THEN {'v': size} END IGNORE NULLS)
            OVER one_life AS size_put
    FROM lives
    WINDOW one_life AS (PARTITION BY id, life ORDER BY seq)
),
shown AS (
    SELECT id, seq, {'live': live, 'name': name_put.v, 'size': size_put.v} AS version FROM states
),
changes AS (
    SELECT * FROM shown
    QUALIFY version IS DISTINCT FROM
        lag(version, 1, {'live': false, 'name': NULL, 'size': NULL}) OVER (PARTITION BY id ORDER BY seq)
),
ended AS (
    SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS to_seq FROM changes
)
SELECT id, seq AS from_seq, to_seq, version.name AS name, version.size AS size FROM ended WHERE version.live
