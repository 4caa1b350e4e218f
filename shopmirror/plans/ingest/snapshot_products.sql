SELECT * FROM shop_products
