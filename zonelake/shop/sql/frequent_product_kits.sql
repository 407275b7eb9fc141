WITH RECURSIVE total AS (SELECT count(DISTINCT basket) FROM baskets),
grown AS (
    SELECT basket, [product] AS products, count(*) OVER (PARTITION BY product) AS uses FROM baskets
    UNION ALL
    SELECT basket, list_append(products, product), count(*) OVER (PARTITION BY products, product)
    FROM grown JOIN baskets USING (basket)
    WHERE product > products[-1] AND uses >= 3 AND uses * 200 >= (FROM total)
)
SELECT DISTINCT products, len(products)::INTEGER AS product_count, uses AS baskets,
       uses / (FROM total) AS support
FROM grown
WHERE len(products) > 1 AND uses >= 3 AND uses * 200 >= (FROM total)
