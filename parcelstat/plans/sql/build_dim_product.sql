-- Product dimension: category filled, English name, zero weight removed, columns renamed.
SELECT p.product_id, coalesce(p.product_category_name, 'unknown') AS product_category_name,
       p.product_name_lenght AS product_name_length, p.product_description_lenght AS product_description_length,
       p.product_photos_qty,
       CASE WHEN p.product_weight_g = 0 THEN NULL ELSE p.product_weight_g END AS product_weight_g,
       p.product_length_cm, p.product_height_cm, p.product_width_cm,
       coalesce(cn.product_category_name_english, p.product_category_name, 'unknown') AS product_category_name_english
FROM products p LEFT JOIN category_names cn ON cn.product_category_name = p.product_category_name
