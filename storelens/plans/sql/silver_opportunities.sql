-- Silver opportunities as of 2026-06-30: change commits skipped, deleted rows
-- dropped, codes and names standardised, amounts floored at 0, probability
-- clamped to 0..100, and the deal flags added (false when unknown).
SELECT *,
       coalesce(Amount >= 100000, false) AS is_large_deal,
       coalesce(Probability >= 75, false) AS is_high_probability,
       coalesce(NOT IsClosed AND CloseDate < DATE '2026-06-30', false) AS is_overdue,
       CASE WHEN Amount < 10000 THEN 'Small' WHEN Amount < 100000 THEN 'Medium'
            WHEN Amount >= 100000 THEN 'Large' ELSE 'Unknown' END AS deal_size_category,
       CAST(datediff('day', DATE '2026-06-30', CloseDate) AS INTEGER) AS days_to_close
FROM (
    SELECT
        upper(trim(Id, ' ')) AS Id,
        upper(trim(AccountId, ' ')) AS AccountId,
        array_to_string(list_transform(string_split(lower(trim(Name, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS Name,
        array_to_string(list_transform(string_split(lower(trim(StageName, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS StageName,
        CASE WHEN Amount < 0 THEN 0 ELSE Amount END AS Amount,
        CASE WHEN Probability < 0 THEN 0 WHEN Probability > 100 THEN 100 ELSE Probability END AS Probability,
        CloseDate,
        IsClosed,
        IsWon,
        upper(trim(OwnerId, ' ')) AS OwnerId
    FROM crm_opportunities o
    WHERE IsDeleted = false
      AND Id IS NOT NULL AND Name IS NOT NULL AND StageName IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM crm_opportunities c
                      WHERE c.commit_version = o.commit_version AND c.change_type IN ('update', 'delete'))
)
