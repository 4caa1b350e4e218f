SELECT product_code, buy_price, list_price, list_price - buy_price AS margin FROM shop_products
