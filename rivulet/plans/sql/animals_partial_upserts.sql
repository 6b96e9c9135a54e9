-- Per id, each column from the last upsert that wrote it.
SELECT id,
    max(CASE WHEN list_contains(written, 'name') THEN struct_pack(s := seq, v := name) END).v AS name,
    max(CASE WHEN list_contains(written, 'size') THEN struct_pack(s := seq, v := size) END).v AS size
FROM animal_mutations
WHERE id IS NOT NULL AND op = 'upsert'
GROUP BY id
