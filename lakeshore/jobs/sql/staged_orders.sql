-- Deduplicated, trimmed and imputed order rows with the cleaning flags (DuckDB).
-- The deduplicated feed rows are substituted for the placeholder below.
WITH deduped AS (
    SELECT * REPLACE (trim(customer_name, ' ') AS customer_name) FROM ({deduped})
),
means AS (
    SELECT product_id,
        CASE WHEN count(unit_price) > 0 THEN (
            coalesce(CAST(sum(CAST(CASE WHEN abs(unit_price) < 1e18 THEN unit_price END AS DECIMAL(38, 10))) AS DOUBLE), 0)
            + coalesce(sum(CASE WHEN NOT abs(unit_price) < 1e18 THEN unit_price END), 0)
        ) / count(unit_price) END AS mean_price
    FROM deduped GROUP BY product_id
)
SELECT d.* REPLACE (coalesce(d.unit_price, m.mean_price) AS unit_price),
    coalesce(d.quantity >= 1, false) AS quantity_ok,
    d.order_date IS NOT NULL AS order_date_ok,
    CASE WHEN regexp_matches(
            regexp_replace(regexp_replace(lower(trim(d.customer_email, ' ')), '[^a-z0-9@._-]', '', 'g'), '@+', '@', 'g'),
            '@[^@]+\.[^@]+')
         THEN regexp_replace(regexp_replace(lower(trim(d.customer_email, ' ')), '[^a-z0-9@._-]', '', 'g'), '@+', '@', 'g')
    END AS clean_email
FROM deduped d LEFT JOIN means m ON d.product_id IS NOT DISTINCT FROM m.product_id
