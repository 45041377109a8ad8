-- One feed row per order_id (NULL ids are one key), all 19 columns (DuckDB).
-- Kept copy: a usable email first, then the earliest landing, then the
-- smallest row by the remaining columns in table order, NULLs last.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY order_id
            ORDER BY
                CASE WHEN regexp_matches(
                    regexp_replace(regexp_replace(lower(trim(customer_email, ' ')), '[^a-z0-9@._-]', '', 'g'), '@+', '@', 'g'),
                    '@[^@]+\.[^@]+') THEN 0 ELSE 1 END,
                landed_at ASC NULLS LAST,
                order_date ASC NULLS LAST, shipping_date ASC NULLS LAST, status ASC NULLS LAST,
                quantity ASC NULLS LAST, unit_price ASC NULLS LAST, payment_method ASC NULLS LAST,
                customer_id ASC NULLS LAST, customer_name ASC NULLS LAST, customer_email ASC NULLS LAST,
                customer_city ASC NULLS LAST, customer_state ASC NULLS LAST, product_id ASC NULLS LAST,
                product_name ASC NULLS LAST, category ASC NULLS LAST, supplier ASC NULLS LAST,
                review ASC NULLS LAST, source_file ASC NULLS LAST
        ) AS rn
    FROM order_feed
)
WHERE rn = 1
