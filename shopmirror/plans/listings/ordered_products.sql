SELECT product_code, product_name, product_line
FROM shop_products SEMI JOIN shop_orderdetails USING (product_code)
