-- The changes with the columns of their image; `place` numbers those of an id in order.
-- uses: change_records
SELECT *,
    row_number() OVER (
        PARTITION BY source_table, id
        ORDER BY ts_ms NULLS FIRST, source_lsn NULLS FIRST, kafka_offset, kafka_partition
    ) AS place,
    image ->> 'name' AS name,
    image ->> 'email' AS email,
    image ->> 'country' AS country,
    image ->> 'created_at' AS created_at,
    image ->> 'phone' AS phone,
    image ->> 'license_number' AS license_number,
    image ->> 'city' AS city,
    image ->> 'rating' AS rating_text,
    regexp_full_match(rating_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS rating_is_number,
    CASE WHEN rating_is_number THEN try_cast(rating_text AS DOUBLE) END AS rating,
    try(from_base64(rating_text)) AS rating_bytes,
    CASE
        WHEN rating_is_number THEN try_cast(rating_text AS DECIMAL(3, 2))
        WHEN octet_length(rating_bytes) BETWEEN 1 AND 8 THEN try_cast(0.01 * (
            ('0x' || hex(rating_bytes))::UBIGINT::HUGEINT
            - if(hex(rating_bytes) >= '8', 1::HUGEINT << (8 * octet_length(rating_bytes)), 0)
        )::DECIMAL(20, 0) AS DECIMAL(3, 2))
    END AS decoded_rating,
    CASE
        WHEN lower(trim(image ->> 'active')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(image ->> 'active')) IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS active,
    CASE
        WHEN regexp_full_match(created_at, '-?[0-9]+')
            AND try_cast(created_at AS BIGINT) BETWEEN -62135596800000000 AND 253402300799999999
        THEN make_timestamp(created_at::BIGINT)
    END AS decoded_created_at
FROM change_records
WHERE op IN ('c', 'u', 'r', 'd') AND id IS NOT NULL
