-- Consecutive versions of an opportunity in different stages.
WITH cleaned AS (
    SELECT upper(trim(Id, ' ')) AS Id, commit_version, LastModifiedDate, greatest(Amount, 0) AS Amount,
           array_to_string(list_transform(string_split(trim(StageName, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS StageName
    FROM crm_opportunities WHERE change_type <> 'delete' AND coalesce(IsDeleted, false) = false
), versions AS (
    SELECT * FROM cleaned WHERE Id IS NOT NULL AND StageName IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY Id, commit_version
        ORDER BY LastModifiedDate DESC, StageName DESC, Amount DESC NULLS LAST) = 1
), pairs AS (
    SELECT *, lag(StageName) OVER w AS from_stage, lag(LastModifiedDate) OVER w AS since
    FROM versions WINDOW w AS (PARTITION BY Id ORDER BY commit_version)
)
SELECT from_stage, StageName AS to_stage, count(*) AS moves, count(DISTINCT Id) AS opportunities, sum(Amount) AS moved_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS exit_share,
       avg((epoch_us(LastModifiedDate) - epoch_us(since)) / 86400e6) AS average_days
FROM pairs WHERE from_stage <> StageName GROUP BY from_stage, StageName
