-- Last upsert per id, whole row.
SELECT id, name, size
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rank_no
    FROM animal_mutations
    WHERE id IS NOT NULL AND op = 'upsert'
)
WHERE rank_no = 1
