-- Each order-item record once, parsed into text fields.
WITH records AS (
    SELECT "partition", "offset", "timestamp", key, value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy_no
        FROM order_item_log
    )
    WHERE copy_no = 1
),
item_objects AS (
    SELECT *,
        CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
             THEN decode(value)::JSON END AS body
    FROM records
),
items AS (
    SELECT "partition", "offset",
        body ->> 'order_id' AS order_id,
        body ->> 'order_item_id' AS order_item_id,
        body ->> 'product_id' AS product_id,
        body ->> 'seller_id' AS seller_id,
        body ->> 'shipping_limit_date' AS shipping_limit_date,
        body ->> 'price' AS price,
        body ->> 'freight_value' AS freight_value,
        "timestamp" AS receive_time
    FROM item_objects
)
SELECT * FROM items
