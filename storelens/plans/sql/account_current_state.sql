-- Current state of the crm_accounts change feed: per cleaned Id, the image of
-- the last commit touching it (a removal wins within a commit, then the
-- latest LastModifiedDate); removed Ids are absent.
WITH keyed AS (
    SELECT upper(trim(Id, ' ')) AS Id, Name, Type, Active__c, AnnualRevenue, NumberOfEmployees, ParentId,
           timezone('UTC', LastModifiedDate) AS LastModifiedDate, commit_version,
           (change_type = 'delete' OR coalesce(IsDeleted, false)) AS removed
    FROM crm_accounts
    WHERE Id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY commit_version DESC, removed DESC,
                                 LastModifiedDate DESC NULLS LAST) AS r
    FROM keyed
)
SELECT Id, Name, Type, Active__c, AnnualRevenue, NumberOfEmployees, ParentId, LastModifiedDate, commit_version
FROM ranked
WHERE r = 1 AND NOT removed
