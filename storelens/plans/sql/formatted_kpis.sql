-- Revenue, total discount and average order value as US-dollar text:
-- '$', comma thousands separators, exactly two decimals rounded half-up.
WITH totals AS (
    SELECT CAST(sum(net_amount) * 100 AS HUGEINT) AS revenue_cents,
           CAST(sum(discount_amount) * 100 AS HUGEINT) AS discount_cents,
           count(*) AS n
    FROM fact_sales
),
cents AS (
    SELECT revenue_cents, discount_cents,
           CASE WHEN n > 0 AND revenue_cents IS NOT NULL
                THEN sign(revenue_cents) * ((2 * abs(revenue_cents) + n) // (2 * n)) END AS aov_cents
    FROM totals
),
parts AS (
    SELECT k, v, reverse(CAST(abs(v) // 100 AS VARCHAR)) AS rev_int, lpad(CAST(abs(v) % 100 AS VARCHAR), 2, '0') AS frac
    FROM cents
    UNPIVOT (v FOR k IN (revenue_cents, discount_cents, aov_cents))
),
text AS (
    SELECT k, '$' || CASE WHEN v < 0 THEN '-' ELSE '' END
              || reverse(array_to_string(list_transform(range(0, length(rev_int), 3), lambda i: substr(rev_int, i + 1, 3)), ','))
              || '.' || frac AS t
    FROM parts
)
SELECT (SELECT t FROM text WHERE k = 'revenue_cents') AS revenue_usd,
       (SELECT t FROM text WHERE k = 'discount_cents') AS total_discount_usd,
       (SELECT t FROM text WHERE k = 'aov_cents') AS average_order_value_usd
