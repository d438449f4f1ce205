-- Per owner: all, open and overdue opportunities, overdue amount and mean
-- days overdue, as of 2026-06-30.
SELECT OwnerId AS owner_id,
       count(*) AS opportunities,
       count(*) FILTER (WHERE IsClosed = false) AS open_opportunities,
       count(*) FILTER (WHERE is_overdue) AS overdue_opportunities,
       CAST(sum(Amount) FILTER (WHERE is_overdue) AS DECIMAL(28,2)) AS overdue_amount,
       avg(CAST(-days_to_close AS DOUBLE)) FILTER (WHERE is_overdue) AS average_days_overdue
FROM silver_opportunities
GROUP BY 1
