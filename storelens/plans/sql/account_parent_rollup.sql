-- Net revenue rolled up from customers to their ultimate parent account.
-- parent(x) is the smallest ParentId of account x, kept when it is itself an
-- account id; chains are followed to the top.
WITH RECURSIVE parents AS (
    SELECT a.Id AS node, CASE WHEN min(a.ParentId) IN (SELECT Id FROM silver_accounts) THEN min(a.ParentId) END AS parent
    FROM silver_accounts a
    GROUP BY 1
),
walk AS (
    SELECT node, node AS cur, 0 AS depth FROM parents
    UNION ALL
    SELECT w.node, p.parent, w.depth + 1
    FROM walk w JOIN parents p ON p.node = w.cur
    WHERE p.parent IS NOT NULL AND w.depth < 10000
),
tops AS (SELECT node, arg_max(cur, depth) AS top, max(depth) AS depth FROM walk GROUP BY 1),
per_customer AS (
    SELECT customer_id, sum(net_amount) AS revenue FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(t.top, c.customer_id) AS ultimate_parent_id,
       count(*) AS member_customers,
       CAST(sum(c.revenue) AS DECIMAL(34,2)) AS revenue,
       CAST(max(coalesce(t.depth, 0)) AS INTEGER) AS depth
FROM per_customer c
LEFT JOIN tops t ON t.node = c.customer_id
GROUP BY 1
