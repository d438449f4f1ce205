-- Per opportunity_owner_id: distinct linked opportunities (name, stage, owner, amount;
-- NULLs equal), their amount counted once each, and the matched sales.
WITH per_opportunity AS (
    SELECT opportunity_name_sf, opportunity_stage, opportunity_owner_id, opportunity_amount,
           sum(net_amount) AS revenue, count(*) AS rows
    FROM fact_sales
    WHERE opportunity_name_sf IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT opportunity_owner_id, count(*) AS linked_opportunities,
       CAST(sum(opportunity_amount) AS DECIMAL(28,2)) AS linked_amount,
       CAST(sum(revenue) AS DECIMAL(34,2)) AS realised_revenue,
       CAST(sum(rows) AS BIGINT) AS transaction_count
FROM per_opportunity
GROUP BY 1
