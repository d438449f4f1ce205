-- Per calendar month: rows, rows matched to an opportunity, and revenue of
-- matched and unmatched rows.
SELECT cal.year_month AS year_month,
       count(*) AS rows,
       count(*) FILTER (WHERE f.opportunity_name_sf IS NOT NULL) AS matched_rows,
       CAST(sum(f.net_amount) FILTER (WHERE f.opportunity_name_sf IS NOT NULL) AS DECIMAL(34,2)) AS matched_revenue,
       CAST(sum(f.net_amount) FILTER (WHERE f.opportunity_name_sf IS NULL) AS DECIMAL(34,2)) AS unmatched_revenue,
       CAST(count(*) FILTER (WHERE f.opportunity_name_sf IS NOT NULL) AS DOUBLE) / count(*) AS matched_share
FROM fact_sales f
LEFT JOIN dim_calendar cal ON f.transaction_date = cal.date
GROUP BY 1
