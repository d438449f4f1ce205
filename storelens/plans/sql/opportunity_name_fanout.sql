-- Opportunity names (trimmed, upper-cased) shared by several opportunities
-- and used by sales, with the extra fact rows the name match creates.
WITH o AS (
    SELECT upper(trim(Name, ' ')) AS name_key, count(*) AS opportunity_rows
    FROM silver_opportunities GROUP BY 1 HAVING count(*) >= 2
),
t AS (
    SELECT upper(trim(opportunity_name, ' ')) AS name_key, count(*) AS transaction_rows
    FROM silver_transactions WHERE opportunity_name IS NOT NULL GROUP BY 1
)
SELECT o.name_key, o.opportunity_rows, t.transaction_rows,
       t.transaction_rows * (o.opportunity_rows - 1) AS extra_fact_rows
FROM o JOIN t ON t.name_key = o.name_key
