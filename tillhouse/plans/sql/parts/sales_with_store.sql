FROM sales LEFT JOIN stores USING (store_id)
