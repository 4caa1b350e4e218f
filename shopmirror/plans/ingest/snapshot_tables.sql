WITH counted (table_name, row_count, column_name, filled_count) AS (
    SELECT 'shop_customers', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM shop_customers)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'shop_employees', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM shop_employees)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'shop_offices', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM shop_offices)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'shop_orderdetails', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM shop_orderdetails)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'shop_orders', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM shop_orders)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'shop_payments', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM shop_payments)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'shop_product_lines', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM shop_product_lines)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'shop_products', *
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM shop_products)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n)))
)
SELECT table_name, column_name, ordinal_position::INT AS position, row_count,
       row_count - filled_count AS null_count
FROM counted JOIN information_schema.columns USING (table_name, column_name)
