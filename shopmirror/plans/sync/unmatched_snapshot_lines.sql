SELECT order_number, product_code, quantity_ordered, price_each, order_line_number,
       EXISTS (
           SELECT 1 FROM shop_orderdetails l
           WHERE l.order_number = s.order_number
             AND l.product_code IS NOT DISTINCT FROM s.product_code
             AND l.quantity_ordered IS NOT DISTINCT FROM s.quantity_ordered
             AND l.price_each IS NOT DISTINCT FROM s.price_each
             AND l.order_line_number IS NOT DISTINCT FROM s.order_line_number
       ) AS null_only
FROM snap_orderdetails s
ANTI JOIN shop_orderdetails USING (
    order_number, product_code, quantity_ordered, price_each, order_line_number
)
