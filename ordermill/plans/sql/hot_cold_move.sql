SELECT order_id, order_date,
    if(
        order_date < max(order_date) OVER ()
            AND sum(strlen(raw_json)) OVER (ORDER BY order_date DESC NULLS LAST)
                > least(300 * 1048576, sum(strlen(raw_json)) OVER () / 2),
        'cold',
        'hot'
    ) AS storage,
    total_amount
FROM {{live}}
