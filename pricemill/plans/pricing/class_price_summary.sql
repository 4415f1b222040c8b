SELECT
    type,
    grouping(drug_class) = 1 AS is_total,
    drug_class,
    count(*) AS offer_count,
    count(DISTINCT drug_id) AS product_count,
    min(price) AS min_price,
    median((price * 100)::BIGINT) / 100 AS median_price,
    max(price) AS max_price
FROM {{price_catalog}}
GROUP BY GROUPING SETS ((type, drug_class), (type))
