WITH different AS (
    SELECT order_number, product_code, quantity_ordered, price_each, order_line_number,
           bool_or(is_live) AS in_source, bool_or(NOT is_live) AS in_target
    FROM (
        SELECT *, true AS is_live FROM shop_orderdetails
        UNION ALL BY NAME
        SELECT *, false AS is_live FROM snap_orderdetails
    )
    GROUP BY 1, 2, 3, 4, 5
), sized AS (
    SELECT *,
           sum(in_source::INT) OVER same_key AS source_rows,
           sum(in_target::INT) OVER same_key AS target_rows
    FROM different
    WINDOW same_key AS (PARTITION BY order_number, product_code)
)
SELECT order_number, product_code, quantity_ordered, price_each, order_line_number,
       CASE
           WHEN source_rows > 1 THEN 'held'
           WHEN target_rows = 0 THEN 'insert'
           WHEN target_rows = 1 AND in_target THEN 'unchanged'
           ELSE 'update'
       END AS change_type
FROM sized
WHERE CASE WHEN source_rows > 1 THEN in_target ELSE in_source END
