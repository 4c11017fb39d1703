SELECT country, city,
    row_number() OVER (PARTITION BY country, city ORDER BY sum(quantity) DESC, product_id)::INT
        AS position,
    product_id, sum(quantity)::BIGINT AS units, {{revenue}} AS revenue
FROM fact_orders
GROUP BY country, city, product_id
QUALIFY position <= 10
