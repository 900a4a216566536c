-- The clean order lines, flagged where amount, quantity and price are unusable or disagree.
SELECT *, coalesce(
    least(sls_sales, sls_quantity, sls_price) < 1 OR sls_sales <> sls_quantity::HUGEINT * sls_price,
    true
) AS inconsistent
FROM silver_sales
