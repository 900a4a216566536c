WITH RECURSIVE contents AS (
    SELECT DISTINCT sls_ord_num, subcategory
    FROM crm_sales_details
    JOIN dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
    WHERE sls_ord_num NOTNULL AND subcategory NOTNULL
), weighed AS (
    SELECT *, count(*) OVER (PARTITION BY subcategory) / baskets AS own_support
    FROM (SELECT *, (SELECT count(DISTINCT sls_ord_num) FROM contents) AS baskets FROM contents)
), subsets AS (
    SELECT sls_ord_num, baskets, [subcategory] AS items, own_support AS chance FROM weighed
    UNION ALL
    SELECT sls_ord_num, subsets.baskets, list_append(items, subcategory), chance * own_support
    FROM subsets JOIN weighed USING (sls_ord_num) WHERE subcategory > items[-1] AND len(items) < 4
)
SELECT items[1] AS item_1, items[2] AS item_2, items[3] AS item_3, items[4] AS item_4,
    count(*) AS basket_count, basket_count / baskets AS support, support / min(chance) AS lift
FROM subsets WHERE len(items) > 1 GROUP BY items, baskets
HAVING basket_count >= 5 AND basket_count * 1000 >= baskets
