-- Versions of each customer: commits between which its attributes stayed equal.
WITH images AS (
    SELECT upper(trim(Id, ' ')) AS customer_id, commit_version, LastModifiedDate AS changed_at,
           change_type = 'delete' OR coalesce(IsDeleted, false) AS removed,
           {'customer_name': array_to_string(list_transform(string_split(lower(trim(Name, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' '),
            'customer_type': array_to_string(list_transform(string_split(lower(trim(Type, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' '),
            'industry': array_to_string(list_transform(string_split(lower(trim(Industry, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' '),
            'billing_country': array_to_string(list_transform(string_split(lower(trim(BillingCountry, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' '),
            'annual_revenue': CASE WHEN AnnualRevenue < 0 THEN 0 ELSE AnnualRevenue END,
            'number_of_employees': CASE WHEN NumberOfEmployees < 0 THEN 0 ELSE NumberOfEmployees END,
            'is_active': coalesce(Active__c = 'Yes', false)} AS attributes
    FROM crm_accounts WHERE Id IS NOT NULL
), single AS (
    SELECT *, CASE WHEN NOT removed THEN CAST(attributes AS VARCHAR) END AS state FROM images
    QUALIFY row_number() OVER (PARTITION BY customer_id, commit_version ORDER BY removed DESC, changed_at DESC,
        attributes.customer_name DESC NULLS LAST, attributes.customer_type DESC NULLS LAST, attributes.industry DESC NULLS LAST,
        attributes.billing_country DESC NULLS LAST, attributes.annual_revenue DESC NULLS LAST,
        attributes.number_of_employees DESC NULLS LAST, attributes.is_active DESC) = 1
), turns AS (
    SELECT * FROM single
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY commit_version)
), spans AS (
    SELECT *, lead(commit_version) OVER (PARTITION BY customer_id ORDER BY commit_version) AS to_commit FROM turns
)
SELECT customer_id, commit_version AS from_commit, to_commit, changed_at, unnest(attributes) FROM spans WHERE NOT removed
