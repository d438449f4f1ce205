-- Per deal size and age at which a deal closed: deals that old or older, those closed
-- and won at that age, and the shares still open and won by then.
WITH images AS (
    SELECT *, (change_type = 'delete' OR coalesce(IsDeleted, false)) AS removed,
           row_number() OVER (PARTITION BY upper(trim(Id, ' ')) ORDER BY commit_version DESC,
                              (change_type = 'delete' OR coalesce(IsDeleted, false)) DESC, LastModifiedDate DESC NULLS LAST) AS r
    FROM crm_opportunities WHERE Id IS NOT NULL
),
deals AS (
    SELECT CASE WHEN Amount < 10000 THEN 'Small' WHEN Amount < 100000 THEN 'Medium' WHEN Amount >= 100000 THEN 'Large' ELSE 'Unknown' END AS deal_size_category,
           coalesce(IsClosed AND CloseDate <= DATE '2026-06-30', false) AS closed, coalesce(IsWon, false) AS won,
           CAST(timezone('UTC', CreatedDate) AS DATE) AS created, CloseDate
    FROM images WHERE r = 1 AND NOT removed
),
aged AS (
    SELECT *, greatest(datediff('day', created, CASE WHEN closed THEN CloseDate ELSE DATE '2026-06-30' END), 0) AS age_days
    FROM deals WHERE created <= DATE '2026-06-30'
),
ages AS (
    SELECT deal_size_category, age_days, count(*) FILTER (closed) AS closed, count(*) FILTER (closed AND won) AS won
    FROM aged GROUP BY 1, 2 HAVING count(*) FILTER (closed) > 0
),
counted AS (
    SELECT a.*, (SELECT count(*) FROM aged d WHERE d.deal_size_category = a.deal_size_category AND d.age_days >= a.age_days) AS at_risk
    FROM ages a
),
shares AS (
    SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY deal_size_category ORDER BY age_days) AS open_share FROM counted
),
before AS (
    SELECT *, coalesce(lag(open_share) OVER (PARTITION BY deal_size_category ORDER BY age_days), 1) AS open_before FROM shares
)
SELECT deal_size_category, CAST(age_days AS INTEGER) AS age_days, at_risk, closed, won, open_share,
       sum(won / at_risk * open_before) OVER (PARTITION BY deal_size_category ORDER BY age_days) AS won_share
FROM before
