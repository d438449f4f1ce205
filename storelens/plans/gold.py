"""Gold layer: the customer and product dimensions, the inventory fact and
the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storelens.operators import cleaning, joins
from storelens.operators.ordinals import number_and_count, number_sorted

SILVER_INVENTORY_TABLE = "retail_silver.inventory_catalog"

DIM_CUSTOMER_MAPPING = {
    "customer_id": "Id",
    "customer_name": "Name",
    "customer_type": "Type",
    "billing_city": "BillingCity",
    "billing_state": "BillingState",
    "billing_country": "BillingCountry",
    "phone": "Phone",
    "website": "Website",
    "industry": "Industry",
    "annual_revenue": "AnnualRevenue",
    "number_of_employees": "NumberOfEmployees",
    "description": "Description",
}
DIM_PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "subcategory", "brand",
    "unit_price", "supplier_name", "launch_date", "updated_at",
]
FACT_INVENTORY_COLUMNS = [
    "inventory_id", "product_id", "store_id", "stock_quantity", "reorder_level",
    "is_low_stock", "warehouse_location", "last_stock_update", "processed_at",
    "data_source", "source_table",
]
FACT_SALES_COLUMNS = [
    "transaction_id", "opportunity_name", "product_id", "store_id", "quantity",
    "selling_price", "discount_amount", "gross_amount", "net_amount",
    "transaction_timestamp", "transaction_date", "payment_mode", "sales_channel",
    "opportunity_name_sf", "opportunity_stage", "opportunity_owner_id",
    "opportunity_amount", "customer_id",
]


def dim_customer(accounts: DataFrame) -> DataFrame:
    """Active accounts (``Active__c`` exactly ``'Yes'``) as customers.
    Repeated ids stay repeated."""
    return cleaning.project(cleaning.keep_active(accounts, "Active__c", "Yes"), DIM_CUSTOMER_MAPPING)


def dim_product(products: DataFrame) -> DataFrame:
    """Active products; every version stays."""
    return cleaning.keep_active(products, "is_active", True).select(DIM_PRODUCT_COLUMNS)


def fact_inventory(inventory: DataFrame, source_table: str = SILVER_INVENTORY_TABLE) -> DataFrame:
    """Every silver inventory row, tagged with the table it came from."""
    return inventory.withColumn("source_table", F.lit(source_table)).select(FACT_INVENTORY_COLUMNS)


def customer_ordinals(customers: DataFrame) -> DataFrame:
    """``(ordinal, customer_id)``: customer rows numbered 0..N-1 in ascending
    id order (code points), repeats included."""
    return number_sorted(customers, "customer_id")


def fact_sales(txns: DataFrame, opps: DataFrame, customers: DataFrame,
               attribute_unmatched: bool = True) -> DataFrame:
    """Sales matched to opportunities by name, one customer per sale.

    A sale with no account is attributed to the active customer at position
    ``|xxhash64(transaction_id)| mod N`` of the sorted customer ids, as the
    sales reports expect; pass ``attribute_unmatched=False`` to leave those
    sales without a customer instead. The customers are numbered and counted in
    one step; the attribution itself is a join, so the plan does not grow with N.
    """
    matched = joins.match_opportunities(txns, opps).withColumn(
        "transaction_date", F.to_date("transaction_timestamp"))
    ordinals, n = number_and_count(customers, "customer_id") if attribute_unmatched else (None, 0)
    return joins.assign_customers(matched, ordinals, n, attribute_unmatched).select(FACT_SALES_COLUMNS)
