(
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count
    FROM {{baskets}} a JOIN {{baskets}} b USING (customer_id, city, order_hour)
    WHERE a.product_id <> b.product_id
    GROUP BY ALL
)
