SELECT * FROM stored_sales WHERE NOT is_cancelled AND quantity > 0
