-- Seller city values containing an ASCII digit or one of / @ \ ,
SELECT seller_city, count(*) AS sellers FROM sellers
WHERE regexp_matches(seller_city, '[0-9/@\\,]') GROUP BY seller_city
