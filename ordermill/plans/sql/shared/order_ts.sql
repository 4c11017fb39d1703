CASE WHEN regexp_full_match(
    order_timestamp,
    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
) THEN make_timestamp(epoch_us(try_cast(
    order_timestamp || if(regexp_matches(order_timestamp, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
    AS TIMESTAMPTZ
))) END
