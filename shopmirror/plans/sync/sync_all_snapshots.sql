WITH per_key (table_name, live, stored, versions) AS (
    SELECT 'shop_product_lines', count(is_live), count(*) - count(is_live),
           count(DISTINCT (
               text_description, html_description, image
           ))
    FROM (SELECT *, true AS is_live FROM shop_product_lines
          UNION ALL BY NAME FROM snap_product_lines)
    GROUP BY product_line
    UNION ALL
    SELECT 'shop_orders', count(is_live), count(*) - count(is_live),
           count(DISTINCT (
               order_date, required_date, shipped_date, status, comments, customer_number
           ))
    FROM (SELECT *, true AS is_live FROM shop_orders
          UNION ALL BY NAME FROM snap_orders)
    GROUP BY order_number
    UNION ALL
    SELECT 'shop_orderdetails', count(is_live), count(*) - count(is_live),
           count(DISTINCT (
               quantity_ordered, price_each, order_line_number
           ))
    FROM (SELECT *, true AS is_live FROM shop_orderdetails
          UNION ALL BY NAME FROM snap_orderdetails)
    GROUP BY order_number, product_code
), tables AS (
    SELECT table_name,
           coalesce(max(greatest(live, stored)), 0) <= 1 AS is_merged,
           coalesce(if(is_merged, sum(live), sum(stored)), 0)::BIGINT AS row_count,
           count(*) FILTER (stored = 0) AS inserts,
           count(*) FILTER (versions = 2) AS updates,
           count(*) FILTER (live = 0) AS deletes,
           count(*) FILTER (live = 1 AND stored = 1 AND versions = 1) AS others
    FROM (SELECT unnest(['shop_product_lines', 'shop_orders', 'shop_orderdetails']) AS table_name)
    LEFT JOIN per_key USING (table_name)
    GROUP BY table_name
)
SELECT table_name,
       if(is_merged, 'merged', 'rejected') AS outcome,
       if(is_merged, inserts, NULL) AS inserted,
       if(is_merged, updates, NULL) AS updated,
       if(is_merged, deletes, NULL) AS deleted,
       if(is_merged, others, NULL) AS unchanged,
       row_count
FROM tables
