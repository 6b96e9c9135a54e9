-- Each order of the feed: latest status, number of items and their total value.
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
newest_items AS (
    SELECT order_id, order_item_id,
        CASE WHEN regexp_full_match(price, '[0-9]+([.][0-9]+)?') THEN price::DOUBLE ELSE 0 END
        + CASE WHEN regexp_full_match(freight_value, '[0-9]+([.][0-9]+)?') THEN freight_value::DOUBLE ELSE 0 END
            AS amount
    FROM items
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY receive_time DESC, "partition" DESC, "offset" DESC) = 1
),
totals AS (
    SELECT order_id, count(*) AS items, sum(amount) AS total FROM newest_items GROUP BY order_id
),
latest AS (
    SELECT order_id, order_status, order_receive_time
    FROM order_feed
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_receive_time DESC NULLS LAST, order_status DESC NULLS LAST) = 1
)
SELECT latest.*, coalesce(items, 0) AS items, coalesce(total, 0) AS total
FROM latest LEFT JOIN totals USING (order_id)
