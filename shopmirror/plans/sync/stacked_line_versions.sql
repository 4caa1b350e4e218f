SELECT *, 'live' AS origin FROM shop_orderdetails
UNION ALL BY NAME
SELECT *, 'snapshot' AS origin FROM snap_orderdetails
