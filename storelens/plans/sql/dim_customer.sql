-- Customers: silver accounts whose Active__c is exactly 'Yes'.
SELECT Id AS customer_id, Name AS customer_name, Type AS customer_type,
       BillingCity AS billing_city, BillingState AS billing_state, BillingCountry AS billing_country,
       Phone AS phone, Website AS website, Industry AS industry,
       AnnualRevenue AS annual_revenue, NumberOfEmployees AS number_of_employees,
       Description AS description
FROM silver_accounts
WHERE Active__c = 'Yes'
