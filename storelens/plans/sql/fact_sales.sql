-- Sales fact: each silver sale left-joined to every silver opportunity whose
-- name matches ignoring case and outer spaces; blank names match nothing. customer_id is the
-- opportunity's AccountId, or else the active customer at position
-- |xxhash64(transaction_id)| mod N (truncating remainder) in ascending id order.
SELECT
    t.transaction_id, t.opportunity_name, t.product_id, t.store_id, t.quantity,
    t.selling_price, t.discount_amount, t.gross_amount, t.net_amount,
    t.transaction_timestamp, CAST(t.transaction_timestamp AS DATE) AS transaction_date,
    t.payment_mode, t.sales_channel,
    o.Name AS opportunity_name_sf, o.StageName AS opportunity_stage,
    o.OwnerId AS opportunity_owner_id, o.Amount AS opportunity_amount,
    coalesce(o.AccountId, co.customer_id) AS customer_id
FROM silver_transactions t
LEFT JOIN silver_opportunities o
       ON upper(trim(t.opportunity_name, ' ')) = upper(trim(o.Name, ' '))
      AND trim(t.opportunity_name, ' ') <> ''
LEFT JOIN transaction_hashes th ON th.transaction_id = t.transaction_id
LEFT JOIN customer_ordinals co
       ON o.AccountId IS NULL
      AND co.ordinal = abs(th.h % (SELECT greatest(count(*), 1) FROM dim_customer))
