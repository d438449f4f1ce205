-- Silver accounts (the columns the gold layer reads): rows of commits holding
-- an update or delete are skipped, deleted rows dropped, codes and names
-- standardised, negative sizes floored at 0.
SELECT
    upper(trim(Id, ' ')) AS Id,
    array_to_string(list_transform(string_split(lower(trim(Name, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS Name,
    array_to_string(list_transform(string_split(lower(trim(Type, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS Type,
    upper(trim(ParentId, ' ')) AS ParentId,
    array_to_string(list_transform(string_split(lower(trim(BillingCity, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS BillingCity,
    array_to_string(list_transform(string_split(lower(trim(BillingState, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS BillingState,
    array_to_string(list_transform(string_split(lower(trim(BillingCountry, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS BillingCountry,
    trim(Phone, ' ') AS Phone,
    trim(Website, ' ') AS Website,
    array_to_string(list_transform(string_split(lower(trim(Industry, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS Industry,
    CASE WHEN AnnualRevenue < 0 THEN 0 ELSE AnnualRevenue END AS AnnualRevenue,
    CASE WHEN NumberOfEmployees < 0 THEN 0 ELSE NumberOfEmployees END AS NumberOfEmployees,
    Description,
    Active__c
FROM crm_accounts a
WHERE IsDeleted = false
  AND Id IS NOT NULL AND Name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crm_accounts c
                  WHERE c.commit_version = a.commit_version AND c.change_type IN ('update', 'delete'))
