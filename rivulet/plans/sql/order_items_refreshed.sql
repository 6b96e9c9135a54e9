-- The order-items table plus the newest record of each item that it lacks.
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
usable AS (
    SELECT *, try_cast(order_item_id AS INT) AS item_no
    FROM items
    WHERE order_id IS NOT NULL AND regexp_full_match(order_item_id, '[0-9]+')
),
missing AS (
    SELECT order_id, item_no AS order_item_id, product_id, seller_id,
        CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_cast(shipping_limit_date || '+00' AS TIMESTAMPTZ) END AS shipping_limit_date,
        CASE WHEN regexp_full_match(price, '[0-9]+([.][0-9]+)?') THEN price::DOUBLE END AS price,
        CASE WHEN regexp_full_match(freight_value, '[0-9]+([.][0-9]+)?') THEN freight_value::DOUBLE END
            AS freight_value
    FROM usable
    WHERE item_no IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM order_items o WHERE o.order_id = usable.order_id AND o.order_item_id = usable.item_no)
    QUALIFY row_number() OVER (
        PARTITION BY order_id, item_no
        ORDER BY receive_time DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT DISTINCT * FROM order_items
UNION ALL
SELECT * FROM missing
