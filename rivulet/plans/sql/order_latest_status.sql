-- Each order's event with the greatest receive time (ties: greatest status).
SELECT order_id, order_status, order_receive_time
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_receive_time DESC, order_status DESC NULLS LAST) AS rank_no
    FROM order_feed
)
WHERE rank_no = 1
