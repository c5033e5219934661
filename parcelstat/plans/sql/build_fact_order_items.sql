-- Every order line with seller_late: its order's carrier handoff after the line's shipping deadline.
SELECT ol.order_id, ol.order_item_id, ol.product_id, ol.seller_id, ol.shipping_limit_date,
       ol.price, ol.freight_value,
       coalesce(o.order_delivered_carrier_date > ol.shipping_limit_date, false) AS seller_late
FROM order_lines ol LEFT JOIN shop_orders o ON o.order_id = ol.order_id
