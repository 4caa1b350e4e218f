SELECT *, (quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(21, 2) AS amount
FROM shop_orderdetails
