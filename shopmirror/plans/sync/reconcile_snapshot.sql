SELECT order_number, product_code, quantity_ordered, price_each, order_line_number,
       count(*) FILTER (is_live) AS live_count,
       count(*) FILTER (NOT is_live) AS snapshot_count
FROM (
    SELECT *, true AS is_live FROM shop_orderdetails
    UNION ALL BY NAME
    SELECT *, false AS is_live FROM snap_orderdetails
)
GROUP BY 1, 2, 3, 4, 5
HAVING live_count <> snapshot_count
