SELECT * FROM shop_products ORDER BY product_code LIMIT 5
