WITH stated AS (
    SELECT product_id, arg_max(category, msg_offset) AS category FROM {{clean}} GROUP BY ALL
)
SELECT product_id,
    coalesce(stated.category, known.category) AS category,
    known.category AS previous_category,
    CASE
        WHEN known.category IS NULL THEN 'inserted'
        WHEN known.category <> stated.category THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM {{current_categories}} known FULL JOIN stated USING (product_id)
