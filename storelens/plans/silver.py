"""Silver layer: typed, standardised copies of the five bronze sources.

Each builder is a pure ``DataFrame -> DataFrame`` function, so the same code
cleans a batch snapshot and a streaming read. Required-field filters run on the
raw columns: trimming and case changes keep NULL as NULL, so filtering first is
equivalent and lets the filter reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from storelens.functions import numbers, rules
from storelens.functions.timestamps import parse_pos_timestamp
from storelens.operators import cleaning
from storelens.schemas import (
    SILVER_ACCOUNT_COLUMNS,
    SILVER_INVENTORY_COLUMNS,
    SILVER_OPPORTUNITY_COLUMNS,
    SILVER_PRODUCT_COLUMNS,
    SILVER_TRANSACTION_COLUMNS,
)

RELATIONAL_SOURCE = "postgres_bronze"
CRM_SOURCE = "salesforce"

ACCOUNT_CODE_COLUMNS = [
    "Id", "MasterRecordId", "ParentId", "OwnerId", "AccountNumber",
    "BillingPostalCode", "BillingStateCode", "BillingCountryCode",
    "ShippingPostalCode", "ShippingStateCode", "ShippingCountryCode",
]
ACCOUNT_TEXT_COLUMNS = [
    "Name", "Type", "Industry", "Ownership", "Rating",
    "BillingStreet", "BillingCity", "BillingState", "BillingCountry",
    "ShippingStreet", "ShippingCity", "ShippingState", "ShippingCountry",
]
ACCOUNT_TRIM_COLUMNS = ["Phone", "Fax", "Website"]
ACCOUNT_FLOOR_COLUMNS = ["AnnualRevenue", "NumberOfEmployees", "NumberofLocations__c"]

OPPORTUNITY_CODE_COLUMNS = [
    "Id", "AccountId", "OwnerId", "ContactId", "CampaignId", "Pricebook2Id",
    "CreatedById", "LastModifiedById", "TrackingNumber__c", "OrderNumber__c",
]
OPPORTUNITY_TEXT_COLUMNS = [
    "Name", "StageName", "Type", "NextStep", "LeadSource", "ForecastCategory",
    "ForecastCategoryName", "DeliveryInstallationStatus__c",
]
OPPORTUNITY_TRIM_COLUMNS = ["CurrentGenerators__c", "MainCompetitors__c"]
OPPORTUNITY_FLOOR_COLUMNS = ["Amount", "ExpectedRevenue", "TotalOpportunityQuantity"]

PRODUCT_TEXT_COLUMNS = ["product_name", "category", "subcategory", "brand", "supplier_name"]


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def clean_transactions(df: DataFrame) -> DataFrame:
    """Type bronze sale lines and add gross and net amounts.

    Rows without a transaction, product or store id are dropped (blank ids are
    kept). Text stays untrimmed. Unparseable numbers and timestamps become NULL;
    ``rejected_rows`` reports them. Columns the files did not carry (such as
    ``promo_code`` on early files) come through as NULL, and columns that later
    files add follow the known ones unchanged.
    """
    for c in ("promo_code", "source_file"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    typed = (cleaning.require_not_null(df, ["transaction_id", "product_id", "store_id"])
             .withColumns({
                 "quantity": numbers.parse_whole_number("quantity"),
                 "selling_price": numbers.parse_plain_decimal("selling_price"),
                 "discount_amount": numbers.parse_plain_decimal("discount_amount"),
                 "transaction_timestamp": parse_pos_timestamp("transaction_timestamp"),
             }))
    gross = rules.gross_amount("quantity", "selling_price")
    return (typed
            .withColumn("gross_amount", gross)
            .withColumn("net_amount", rules.net_amount("gross_amount", "discount_amount"))
            .select(*SILVER_TRANSACTION_COLUMNS, *(f"`{c}`" for c in df.columns if c not in SILVER_TRANSACTION_COLUMNS)))


def standardise_products(df: DataFrame) -> DataFrame:
    """Product rows in their silver form, none dropped and other columns kept."""
    out = cleaning.normalize_codes(df, ["product_id"])
    out = cleaning.normalize_text(out, PRODUCT_TEXT_COLUMNS)
    return cleaning.floor_at_zero(out, ["unit_price"])


def clean_products(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Standardise products: codes upper-cased, names title-cased, negative
    prices floored at 0; rows missing id, name, category or price dropped.
    Versions and repeats are kept."""
    out = cleaning.require_not_null(df, ["product_id", "product_name", "category", "unit_price"])
    out = cleaning.stamp(standardise_products(out), RELATIONAL_SOURCE, processed_at)
    return out.select(SILVER_PRODUCT_COLUMNS)


def standardise_inventory(df: DataFrame) -> DataFrame:
    """Stock counts in their silver form, none dropped and other columns kept."""
    out = cleaning.normalize_codes(df, ["inventory_id", "product_id", "store_id"])
    out = cleaning.normalize_text(out, ["warehouse_location"])
    out = cleaning.floor_at_zero(out, ["stock_quantity", "reorder_level"])
    return out.withColumn("is_low_stock", rules.is_low_stock("stock_quantity", "reorder_level"))


def clean_inventory(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Standardise stock counts and flag rows at or below the reorder level."""
    out = cleaning.require_not_null(df, ["inventory_id", "product_id", "store_id", "stock_quantity"])
    out = cleaning.stamp(standardise_inventory(out), RELATIONAL_SOURCE, processed_at)
    return out.select(SILVER_INVENTORY_COLUMNS)


def clean_accounts(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Standardise CRM accounts (already free of change commits): deleted rows
    dropped, codes and names standardised, negative sizes floored, and the
    enterprise, parent and listing flags added."""
    out = cleaning.drop_deleted(df)
    out = cleaning.require_not_null(out, ["Id", "Name"])
    out = cleaning.normalize_codes(out, ACCOUNT_CODE_COLUMNS)
    out = cleaning.normalize_text(out, ACCOUNT_TEXT_COLUMNS)
    out = cleaning.trim_columns(out, ACCOUNT_TRIM_COLUMNS)
    out = cleaning.floor_at_zero(out, ACCOUNT_FLOOR_COLUMNS)
    out = out.withColumns({
        "is_enterprise": rules.is_enterprise("AnnualRevenue", "NumberOfEmployees"),
        "has_parent": rules.has_parent("ParentId"),
        "is_publicly_traded": rules.is_publicly_traded("TickerSymbol"),
    })
    out = cleaning.stamp(out, CRM_SOURCE, processed_at)
    return out.select(SILVER_ACCOUNT_COLUMNS)


def clean_opportunities(df: DataFrame, as_of=None, processed_at: Column | None = None) -> DataFrame:
    """Standardise CRM opportunities (already free of change commits) and add
    deal flags as of ``as_of`` (default: today)."""
    as_of = _as_date(as_of)
    out = cleaning.drop_deleted(df)
    out = cleaning.require_not_null(out, ["Id", "Name", "StageName"])
    out = cleaning.normalize_codes(out, OPPORTUNITY_CODE_COLUMNS)
    out = cleaning.normalize_text(out, OPPORTUNITY_TEXT_COLUMNS)
    out = cleaning.trim_columns(out, OPPORTUNITY_TRIM_COLUMNS)
    out = cleaning.floor_at_zero(out, OPPORTUNITY_FLOOR_COLUMNS)
    out = cleaning.clamp(out, "Probability", 0, 100)
    out = out.withColumns({
        "is_large_deal": rules.is_large_deal("Amount"),
        "is_high_probability": rules.is_high_probability("Probability"),
        "is_overdue": rules.is_overdue("IsClosed", "CloseDate", as_of),
        "deal_size_category": rules.deal_size_category("Amount"),
        "days_to_close": rules.days_to_close("CloseDate", as_of),
    })
    out = cleaning.stamp(out, CRM_SOURCE, processed_at)
    return out.select(SILVER_OPPORTUNITY_COLUMNS)

