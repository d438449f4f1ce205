-- Rows that name an account deleted in the CRM, per stored table and column.
WITH images AS (
    SELECT upper(trim(Id, ' ')) AS account, change_type = 'delete' OR coalesce(IsDeleted, false) AS removed
    FROM crm_accounts WHERE Id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(trim(Id, ' ')) ORDER BY commit_version DESC, removed DESC) = 1
), deleted AS (
    SELECT account FROM images WHERE removed
), accounts AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE Id IN (FROM deleted)) AS gone,
           count(*) FILTER (WHERE Id NOT IN (FROM deleted) AND ParentId IN (FROM deleted)) AS orphans
    FROM silver_accounts
)
SELECT 'silver_accounts' AS table_name, 'Id' AS column_name, n AS rows_before, gone AS affected_rows, n - gone AS rows_after FROM accounts
UNION ALL SELECT 'silver_accounts', 'ParentId', n, orphans, n - gone FROM accounts
UNION ALL SELECT 'silver_opportunities', 'AccountId', count(*), count(*) FILTER (WHERE AccountId IN (FROM deleted)), count(*) FROM silver_opportunities
UNION ALL SELECT 'fact_sales', 'customer_id', count(*), count(*) FILTER (WHERE customer_id IN (FROM deleted)), count(*) FROM fact_sales
