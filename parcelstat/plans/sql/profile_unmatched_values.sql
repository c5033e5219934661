-- Product categories absent from the category lookup, with product counts.
SELECT product_category_name AS category_name, count(*) AS products FROM products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL)
GROUP BY 1
