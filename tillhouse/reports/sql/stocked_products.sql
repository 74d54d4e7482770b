SELECT * FROM stored_products WHERE is_physical AND stock_code <> 'B'
