-- Changes that leave a deal open with none in the next 30 days, as of 2026-06-30.
WITH changes AS (
    SELECT upper(trim(Id, ' ')) AS opportunity_id, LastModifiedDate AS changed_at, upper(trim(OwnerId, ' ')) AS owner_id,
           bool_or(change_type = 'delete' OR coalesce(IsClosed, false) OR coalesce(IsDeleted, false))
               OVER (PARTITION BY upper(trim(Id, ' ')), LastModifiedDate) AS ended, commit_version
    FROM crm_opportunities WHERE Id IS NOT NULL
), single AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY opportunity_id, changed_at ORDER BY commit_version DESC, owner_id DESC NULLS LAST) = 1
), followed AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY opportunity_id ORDER BY changed_at) AS resumed_at FROM single
)
SELECT opportunity_id, changed_at AS quiet_since, owner_id, resumed_at FROM followed
WHERE NOT ended AND (resumed_at IS NULL OR resumed_at > changed_at + INTERVAL 720 HOURS)
  AND changed_at + INTERVAL 720 HOURS < TIMESTAMPTZ '2026-06-30 00:00:00+00'
