WITH RECURSIVE partners AS (
    SELECT product_id, first(product_b ORDER BY basket_count DESC, product_b) AS best_partner
    FROM (SELECT DISTINCT product_id FROM {{baskets}})
        LEFT JOIN {{basket_pairs}} ON product_id = product_a
    GROUP BY product_id
), links(one, other) AS (
    SELECT product_id, best_partner FROM partners
    UNION
    SELECT best_partner, product_id FROM partners
), reached(product_id, source) AS (
    SELECT product_id, product_id FROM partners
    UNION
    SELECT other, source FROM reached JOIN links ON product_id = one WHERE source < other
)
SELECT product_id, best_partner, min(source) AS group_id,
    count(*) OVER (PARTITION BY min(source)) AS group_size
FROM partners JOIN reached USING (product_id)
GROUP BY product_id, best_partner
