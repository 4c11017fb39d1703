SELECT count(*) AS row_count, coalesce(sum(strlen(raw_json)), 0)::BIGINT AS size_bytes,
    size_bytes / 1048576 AS size_mb, size_mb > 300 AS should_archive
FROM orders_live
