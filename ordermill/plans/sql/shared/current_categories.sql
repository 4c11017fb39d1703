(
    SELECT product_id, category FROM dim_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, category DESC) = 1
)
