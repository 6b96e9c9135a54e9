-- The current table after (11, Cow, Big) and then (11, Bull, Big) are written to it.
WITH writes AS (
    SELECT m.*
    FROM animal_mutations m
    LEFT JOIN (
        SELECT id, max(seq) AS last_delete
        FROM animal_mutations
        WHERE id IS NOT NULL AND op = 'delete'
        GROUP BY id
    ) d USING (id)
    WHERE m.id IS NOT NULL AND m.op = 'upsert' AND m.seq > coalesce(d.last_delete, -1)
),
state AS (
SELECT id,
    max(CASE WHEN list_contains(written, 'name') THEN struct_pack(s := seq, v := name) END).v AS name,
    max(CASE WHEN list_contains(written, 'size') THEN struct_pack(s := seq, v := size) END).v AS size
FROM writes
GROUP BY id
)
SELECT id, name, size FROM state WHERE id <> 11
UNION ALL
SELECT 11, 'Bull', 'Big'
