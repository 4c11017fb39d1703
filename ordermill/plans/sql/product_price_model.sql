WITH RECURSIVE clipped AS (
    SELECT product_id, count(*) AS prices, list(unit_price::DECIMAL(18, 2) * 100.0::DOUBLE) AS kept
    FROM fact_orders
    GROUP BY product_id
    UNION ALL
    SELECT product_id, prices,
        list_filter(kept, lambda price: abs(price - mean) <= 3 * deviation + 1e-6) AS usual
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM clipped)
    WHERE len(usual) BETWEEN 1 AND len(kept) - 1
)
SELECT product_id, len(kept) AS kept_count, prices - len(kept) AS outlier_count,
    list_avg(kept) / 100 AS mean_price, list_stddev_samp(kept) / 100 AS price_stddev
FROM clipped
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY len(kept)) = 1
