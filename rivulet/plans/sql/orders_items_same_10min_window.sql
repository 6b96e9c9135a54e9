-- Order events paired with item records of the same order in the same 10-minute window.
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
),
orders AS (
    SELECT order_id, to_timestamp((epoch_us(order_receive_time) // 600000000 - 0) * 600) AS window_start
    FROM order_feed
),
item_windows AS (
    SELECT order_id, order_item_id, product_id, to_timestamp((epoch_us(receive_time) // 600000000 - 0) * 600) AS window_start
    FROM items
),
pairs AS (
    SELECT o.order_id, i.order_item_id, i.product_id, o.window_start,
        o.window_start + INTERVAL 10 MINUTE AS window_end
    FROM orders o JOIN item_windows i ON o.order_id = i.order_id AND o.window_start = i.window_start
)
SELECT * FROM pairs
