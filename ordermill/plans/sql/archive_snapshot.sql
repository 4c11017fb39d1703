SELECT 'archive_20250530040506' AS archive_name, {{order_fields}}, raw_json
FROM orders_live
QUALIFY sum(strlen(raw_json)) OVER () > 0
