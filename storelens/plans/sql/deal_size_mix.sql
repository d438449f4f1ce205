-- Opportunity counts, amounts, wins and large deals by deal size and stage.
SELECT deal_size_category, StageName AS stage_name,
       count(*) AS opportunities,
       CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount,
       count(*) FILTER (WHERE IsWon) AS won,
       count(*) FILTER (WHERE is_large_deal) AS large_deals
FROM silver_opportunities
GROUP BY 1, 2
