-- Wide rows: per cell the newest put not masked by a row or cell delete at or after it.
WITH marks AS (
    SELECT row_key,
        max(struct_pack(t := ts_ms, s := seq)) FILTER (WHERE op = 'delete' AND family IS NULL) AS row_delete,
        max(struct_pack(t := ts_ms, s := seq, v := value)) FILTER (WHERE op = 'put' AND family = 'name') AS name_put,
        max(struct_pack(t := ts_ms, s := seq)) FILTER (WHERE op = 'delete' AND family = 'name') AS name_delete,
        max(struct_pack(t := ts_ms, s := seq, v := value)) FILTER (WHERE op = 'put' AND family = 'size') AS size_put,
        max(struct_pack(t := ts_ms, s := seq)) FILTER (WHERE op = 'delete' AND family = 'size') AS size_delete
    FROM animal_cells
    GROUP BY row_key
),
shown AS (
    SELECT row_key,
        CASE WHEN name_put IS NOT NULL
              AND (row_delete IS NULL OR struct_pack(t := name_put.t, s := name_put.s) > row_delete)
              AND (name_delete IS NULL OR struct_pack(t := name_put.t, s := name_put.s) > name_delete)
             THEN name_put.v END AS name,
        CASE WHEN size_put IS NOT NULL
              AND (row_delete IS NULL OR struct_pack(t := size_put.t, s := size_put.s) > row_delete)
              AND (size_delete IS NULL OR struct_pack(t := size_put.t, s := size_put.s) > size_delete)
             THEN size_put.v END AS size
    FROM marks
)
SELECT row_key, name, size FROM shown WHERE name IS NOT NULL OR size IS NOT NULL
