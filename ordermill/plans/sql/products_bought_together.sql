WITH support AS (SELECT product_id, count(*) AS baskets FROM {{baskets}} GROUP BY ALL)
SELECT product_a, product_b, basket_count,
    basket_count * (SELECT count(DISTINCT (customer_id, city, order_hour)) FROM {{baskets}})
        / (a.baskets * b.baskets) AS lift
FROM {{basket_pairs}}
    JOIN support a ON a.product_id = product_a
    JOIN support b ON b.product_id = product_b
WHERE product_a < product_b AND basket_count >= 2
