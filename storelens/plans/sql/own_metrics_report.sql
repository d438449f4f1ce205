-- Revenue, returned units and revenue per unit by brand and headcount band of customers in India.
SELECT p.brand,
       CASE WHEN c.number_of_employees IS NULL THEN 'Unknown' WHEN c.number_of_employees <= 50 THEN 'Up to 50'
            WHEN c.number_of_employees <= 250 THEN 'Up to 250' WHEN c.number_of_employees <= 1000 THEN 'Up to 1000'
            ELSE 'Over 1000' END AS headcount_band,
       CAST(sum(f.net_amount) AS DECIMAL(34,2)) AS revenue,
       CAST(coalesce(sum(-f.quantity) FILTER (f.quantity < 0), 0) AS BIGINT) AS returned_units,
       CAST(sum(f.net_amount) AS DOUBLE) / nullif(CAST(sum(f.quantity) AS DOUBLE), 0) AS revenue_per_unit
FROM fact_sales f
LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE c.billing_country = 'India'
GROUP BY 1, 2
