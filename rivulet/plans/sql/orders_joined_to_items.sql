-- Order events joined to static order items on order id.
SELECT f.order_id, f.order_status, f.order_purchase_timestamp, f.order_receive_time,
    i.order_item_id, i.product_id
FROM order_feed f JOIN order_items i ON f.order_id = i.order_id
