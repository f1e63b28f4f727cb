SELECT * FROM ${first_reviews} SEMI JOIN ${pending_products} USING (product_id)
