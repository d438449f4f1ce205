"""Schemas and column lists of the retail sources and layers."""

from pyspark.sql import types as T

S = T.StringType()

# Point-of-sale file columns, in the order of the first file layout.
TRANSACTION_FILE_COLUMNS = [
    "transaction_id", "opportunity_name", "product_id", "store_id", "quantity",
    "selling_price", "discount_amount", "transaction_timestamp", "payment_mode",
    "sales_channel",
]
# Columns the landing job adds to every file row.
LANDING_COLUMNS = ["source_file", "landed_at"]

BRONZE_TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in TRANSACTION_FILE_COLUMNS + ["promo_code", "source_file"]]
    + [T.StructField("landed_at", T.TimestampType())]
)

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", S), T.StructField("product_name", S),
    T.StructField("category", S), T.StructField("subcategory", S),
    T.StructField("brand", S), T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("supplier_name", S), T.StructField("launch_date", T.DateType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("updated_at", T.TimestampType()),
])

INVENTORY_SCHEMA = T.StructType([
    T.StructField("inventory_id", S), T.StructField("product_id", S),
    T.StructField("store_id", S), T.StructField("stock_quantity", T.IntegerType()),
    T.StructField("reorder_level", T.IntegerType()), T.StructField("warehouse_location", S),
    T.StructField("last_stock_update", T.TimestampType()),
])

# Silver output columns, in order.
SILVER_TRANSACTION_COLUMNS = (
    TRANSACTION_FILE_COLUMNS + ["promo_code", "source_file", "landed_at", "gross_amount", "net_amount"]
)
SILVER_PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "subcategory", "brand", "unit_price",
    "supplier_name", "launch_date", "is_active", "updated_at", "processed_at", "data_source",
]
SILVER_INVENTORY_COLUMNS = [
    "inventory_id", "product_id", "store_id", "stock_quantity", "reorder_level",
    "is_low_stock", "warehouse_location", "last_stock_update", "processed_at", "data_source",
]
SILVER_ACCOUNT_COLUMNS = [
    "Id", "Name", "Type", "AccountNumber", "ParentId", "MasterRecordId",
    "BillingStreet", "BillingCity", "BillingState", "BillingPostalCode",
    "BillingCountry", "BillingStateCode", "BillingCountryCode",
    "BillingLatitude", "BillingLongitude", "BillingGeocodeAccuracy",
    "ShippingStreet", "ShippingCity", "ShippingState", "ShippingPostalCode",
    "ShippingCountry", "ShippingStateCode", "ShippingCountryCode",
    "ShippingLatitude", "ShippingLongitude", "ShippingGeocodeAccuracy",
    "Phone", "Fax", "Website", "PhotoUrl",
    "Industry", "AnnualRevenue", "NumberOfEmployees", "Ownership",
    "TickerSymbol", "Description", "Rating", "Site",
    "Sic", "SicDesc", "NaicsCode", "NaicsDesc", "YearStarted",
    "AccountSource", "DunsNumber", "Tradestyle",
    "OwnerId", "CreatedDate", "CreatedById",
    "LastModifiedDate", "LastModifiedById", "SystemModstamp",
    "LastActivityDate", "LastViewedDate", "LastReferencedDate",
    "CustomerPriority__c", "SLA__c", "Active__c",
    "NumberofLocations__c", "UpsellOpportunity__c",
    "SLASerialNumber__c", "SLAExpirationDate__c",
    "is_enterprise", "has_parent", "is_publicly_traded",
    "processed_at", "data_source",
]
SILVER_OPPORTUNITY_COLUMNS = [
    "Id", "AccountId", "Name", "Description",
    "StageName", "Amount", "Probability", "ExpectedRevenue",
    "TotalOpportunityQuantity", "CloseDate", "Type",
    "NextStep", "LeadSource", "IsClosed", "IsWon",
    "ForecastCategory", "ForecastCategoryName",
    "CampaignId", "HasOpportunityLineItem", "Pricebook2Id",
    "OwnerId", "CreatedDate", "CreatedById",
    "LastModifiedDate", "LastModifiedById", "SystemModstamp",
    "LastActivityDate", "LastStageChangeDate",
    "FiscalQuarter", "FiscalYear", "Fiscal",
    "ContactId", "LastViewedDate", "LastReferencedDate",
    "HasOpenActivity", "HasOverdueTask",
    "DeliveryInstallationStatus__c", "TrackingNumber__c",
    "OrderNumber__c", "CurrentGenerators__c", "MainCompetitors__c",
    "is_large_deal", "is_high_probability", "is_overdue",
    "deal_size_category", "days_to_close",
    "processed_at", "data_source",
]

# Change-feed bookkeeping columns on the CRM sources.
COMMIT_COLUMN = "commit_version"
CHANGE_TYPE_COLUMN = "change_type"
