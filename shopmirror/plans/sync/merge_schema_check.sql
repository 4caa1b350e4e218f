WITH counts AS (
    SELECT 'shop_customers' AS table_name, count(COLUMNS(*)) FROM shop_customers
    UNION ALL BY NAME SELECT 'snap_customers' AS table_name, count(COLUMNS(*)) FROM snap_customers
    UNION ALL BY NAME SELECT 'shop_employees' AS table_name, count(COLUMNS(*)) FROM shop_employees
    UNION ALL BY NAME SELECT 'snap_employees' AS table_name, count(COLUMNS(*)) FROM snap_employees
    UNION ALL BY NAME SELECT 'shop_orderdetails' AS table_name, count(COLUMNS(*)) FROM shop_orderdetails
    UNION ALL BY NAME SELECT 'snap_orderdetails' AS table_name, count(COLUMNS(*)) FROM snap_orderdetails
    UNION ALL BY NAME SELECT 'shop_orders' AS table_name, count(COLUMNS(*)) FROM shop_orders
    UNION ALL BY NAME SELECT 'snap_orders' AS table_name, count(COLUMNS(*)) FROM snap_orders
    UNION ALL BY NAME SELECT 'shop_product_lines' AS table_name, count(COLUMNS(*)) FROM shop_product_lines
    UNION ALL BY NAME SELECT 'snap_product_lines' AS table_name, count(COLUMNS(*)) FROM snap_product_lines
), described AS (
    SELECT 'shop' || table_name[5:] AS live_name, table_name[:4] AS side, column_name, filled,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                          WHEN 'BLOB' THEN 'binary' ELSE lower(data_type) END AS kind
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE filled)
    JOIN information_schema.columns USING (table_name, column_name)
), paired AS (
    SELECT live_name AS table_name, column_name,
           max(kind) FILTER (side = 'snap') AS snapshot_type,
           max(kind) FILTER (side = 'shop') AS live_type,
           max(filled) FILTER (side = 'snap') AS snapshot_filled,
           max(filled) FILTER (side = 'shop') AS live_filled
    FROM described
    GROUP BY ALL
)
SELECT *,
       CASE WHEN snapshot_type IS NULL THEN 'added' WHEN live_type IS NULL THEN 'dropped'
            WHEN snapshot_type <> live_type THEN 'retyped' ELSE 'same' END AS verdict,
       bool_or(snapshot_type IS DISTINCT FROM live_type) OVER (PARTITION BY table_name) AS refused
FROM paired
