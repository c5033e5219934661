-- Products with category, photos, weight and dimensions missing together.
SELECT count(*) AS products, count(*) FILTER (WHERE product_category_name IS NULL) AS blank_category,
       count(*) FILTER (WHERE product_photos_qty IS NULL) AS blank_photos,
       count(*) FILTER (WHERE product_category_name IS NULL AND product_photos_qty IS NULL) AS blank_both,
       count(*) FILTER (WHERE product_weight_g IS NULL) AS blank_weight,
       count(*) FILTER (WHERE product_weight_g IS NULL AND product_length_cm IS NULL AND product_height_cm IS NULL
                        AND product_width_cm IS NULL) AS blank_weight_and_dims
FROM products
