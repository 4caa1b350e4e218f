SELECT DISTINCT * FROM snap_orderdetails
