WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS uses FROM baskets)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets_both,
       a.uses AS baskets_a, b.uses AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM baskets) / (a.uses * b.uses) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.uses, b.uses
HAVING count(*) >= 3
