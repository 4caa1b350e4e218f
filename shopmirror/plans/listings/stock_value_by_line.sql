SELECT product_line,
       sum(quantity_in_stock * buy_price::DECIMAL(21, 2))::DECIMAL(31, 2) AS stock_value
FROM shop_products
GROUP BY product_line
