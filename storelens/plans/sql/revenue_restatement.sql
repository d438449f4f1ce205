-- At the end of every month with landed rows: revenue per sale month, each
-- transaction counted with its last row landed so far.
WITH closings AS (
    SELECT DISTINCT date_trunc('month', landed_at) AS closing FROM silver_transactions
), known AS (
    SELECT closing, t.* FROM closings JOIN silver_transactions t ON date_trunc('month', t.landed_at) <= closing
    QUALIFY row_number() OVER (PARTITION BY closing, transaction_id
        ORDER BY landed_at DESC, net_amount DESC NULLS LAST, transaction_timestamp DESC NULLS LAST) = 1
), sums AS (
    SELECT date_trunc('month', transaction_timestamp) AS sale, closing, count(*) AS transactions, sum(net_amount) AS revenue
    FROM known GROUP BY ALL
), numbered AS (
    SELECT closing, row_number() OVER (ORDER BY closing) AS nth FROM closings
)
SELECT strftime(s.sale, '%Y-%m') AS sale_month, strftime(s.closing, '%Y-%m') AS closing_month, s.transactions, s.revenue,
       s.revenue - p.revenue AS restated
FROM sums s JOIN numbered n ON n.closing = s.closing
LEFT JOIN numbered m ON m.nth = n.nth - 1
LEFT JOIN sums p ON p.closing = m.closing AND p.sale IS NOT DISTINCT FROM s.sale
