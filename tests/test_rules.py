"""Boundary rows for the cleaning rules, flags and attribution."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row, functions as F

from storelens.functions import money, numbers, rules, text
from storelens.functions.timestamps import parse_pos_timestamp
from storelens.operators.joins import assign_customers
from storelens.operators.ordinals import number_sorted
from storelens.plans import calendar, gold, silver


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_text_rules(spark):
    assert one(spark, text.title("v"), " eBook TV ") == "Ebook Tv"
    assert one(spark, text.title("v"), "B2B") == "B2b"
    assert one(spark, text.code("v"), "  p000018 ") == "P000018"
    assert one(spark, text.code("v"), "   ") == ""
    assert one(spark, text.trimmed("v"), "\tx ") == "\tx"
    assert one(spark, text.title("v"), None) is None


def test_number_parsing(spark):
    parse = numbers.parse_whole_number("v")
    assert [one(spark, parse, v) for v in [" 3 ", "-2", "+4", "2.7", "two", None, "3\n"]] == \
        [3, -2, 4, None, None, None, None]
    price = numbers.parse_plain_decimal("v")
    assert [one(spark, price, v) for v in ["10.50", "-50", "1,299.00", "N/A", "1e3", "12.345"]] == \
        [Decimal("10.50"), Decimal("-50.00"), None, None, None, Decimal("12.35")]


def test_timestamp_parsing(spark):
    parse = parse_pos_timestamp("v")
    assert one(spark, parse, "03-Feb-2024 12.05.09 AM") == dt.datetime(2024, 2, 3, 0, 5, 9)
    for bad in ["8-Dec-2023 05.36.54 PM", "2023-05-08 13:51:00", "N/A", "junk", "31-Feb-2024 01.00.00 PM"]:
        assert one(spark, parse, bad) is None


def test_floor_and_clamp_keep_null(spark):
    df = spark.createDataFrame([(-1.0,), (75.0,), (101.0,), (None,)], "p double")
    got = [r[0] for r in df.select(numbers.clamp("p", 0, 100)).collect()]
    assert got == [0.0, 75.0, 100.0, None]
    assert one(spark, numbers.floor_at_zero("v"), None, "v int") is None
    assert one(spark, numbers.floor_at_zero("v"), -5, "v int") == 0


def test_flags(spark):
    df = spark.createDataFrame([(Decimal("1000000"), 500), (None, 501), (None, None)], "r decimal(18,2), e int")
    assert [r[0] for r in df.select(rules.is_enterprise("r", "e")).collect()] == [False, True, False]
    amounts = spark.createDataFrame([(Decimal(x) if x is not None else None,) for x in
                                     ["0", "9999.99", "10000", "100000", None]], "a decimal(18,2)")
    assert [r[0] for r in amounts.select(rules.deal_size_category("a")).collect()] == \
        ["Small", "Small", "Medium", "Large", "Unknown"]
    as_of = dt.date(2026, 6, 30)
    opps = spark.createDataFrame([(False, as_of), (False, as_of - dt.timedelta(days=1)), (None, dt.date(2020, 1, 1))],
                                 "c boolean, d date")
    assert [r[0] for r in opps.select(rules.is_overdue("c", "d", F.lit(as_of))).collect()] == [False, True, False]


def test_transaction_amounts(spark):
    bronze = spark.createDataFrame([
        Row(transaction_id="T1", opportunity_name=None, product_id="P1", store_id="S1", quantity="3",
            selling_price="10.50", discount_amount="1", transaction_timestamp="03-Feb-2024 12.05.09 AM",
            payment_mode="Cash", sales_channel="Store", promo_code=None, source_file="f", landed_at=None),
        Row(transaction_id="T2", opportunity_name=None, product_id="P1", store_id="S1", quantity="1",
            selling_price="5", discount_amount=None, transaction_timestamp="x",
            payment_mode="Cash", sales_channel="Store", promo_code=None, source_file="f", landed_at=None),
        Row(transaction_id=None, opportunity_name=None, product_id="P1", store_id="S1", quantity="1",
            selling_price="5", discount_amount="0", transaction_timestamp="x",
            payment_mode="Cash", sales_channel="Store", promo_code=None, source_file="f", landed_at=None),
    ], "transaction_id string, opportunity_name string, product_id string, store_id string, quantity string, "
       "selling_price string, discount_amount string, transaction_timestamp string, payment_mode string, "
       "sales_channel string, promo_code string, source_file string, landed_at timestamp")
    rows = {r.transaction_id: r for r in silver.clean_transactions(bronze).collect()}
    assert set(rows) == {"T1", "T2"}
    assert rows["T1"].gross_amount == Decimal("31.50") and rows["T1"].net_amount == Decimal("30.50")
    assert rows["T2"].net_amount is None


def test_products_and_inventory_edges(spark):
    # Made-up catalog rows covering each rule.
    products = spark.createDataFrame([
        (None, "a", "Toys", Decimal("1.00"), True), ("P2", None, "Toys", Decimal("1.00"), True),
        ("P3", "c", "misc", Decimal("-3.00"), True), ("P4", "d", "Toys", None, True),
        ("   ", "e", "Toys", Decimal("2.00"), True),
    ], "product_id string, product_name string, category string, unit_price decimal(10,2), is_active boolean")
    for c in ["subcategory", "brand", "supplier_name"]:
        products = products.withColumn(c, F.lit(None).cast("string"))
    products = products.withColumn("launch_date", F.lit(None).cast("date")).withColumn("updated_at", F.current_timestamp())
    out = {r.product_id: r for r in silver.clean_products(products).collect()}
    assert set(out) == {"P3", ""}
    assert out["P3"].unit_price == Decimal("0.00") and out["P3"].category == "Misc"
    inventory = spark.createDataFrame([
        ("I1", "P1", "S1", -4, 10), ("I2", "P1", "S1", 7, 7), ("I3", "P1", "S1", 7, None),
        (None, "P1", "S1", 1, 1), ("I5", None, "S1", 1, 1), ("I6", "P1", None, 1, 1),
    ], "inventory_id string, product_id string, store_id string, stock_quantity int, reorder_level int") \
        .withColumn("warehouse_location", F.lit("zone a")).withColumn("last_stock_update", F.current_timestamp())
    inv = {r.inventory_id: r for r in silver.clean_inventory(inventory).collect()}
    assert set(inv) == {"I1", "I2", "I3"}
    assert (inv["I1"].stock_quantity, inv["I1"].is_low_stock) == (0, True)
    assert inv["I2"].is_low_stock is True and inv["I3"].is_low_stock is False


def test_attribution_positions(spark):
    customers = spark.createDataFrame([("A",), ("B",), ("C",)], "customer_id string")
    ordinals = number_sorted(customers, "customer_id")
    assert [(r.ordinal, r.customer_id) for r in ordinals.orderBy("ordinal").collect()] == [(0, "A"), (1, "B"), (2, "C")]
    sales = spark.createDataFrame([(t, None) for t in ["T1", "T2", "T3", "T5"]] + [("T9", "X")],
                                  "transaction_id string, AccountId string")
    got = {r.transaction_id: r.customer_id for r in assign_customers(sales, ordinals, 3).collect()}
    assert got == {"T1": "C", "T2": "B", "T3": "B", "T5": "A", "T9": "X"}
    none = {r.transaction_id: r.customer_id for r in assign_customers(sales, ordinals.limit(0), 0).collect()}
    assert none["T1"] is None and none["T9"] == "X"


def test_ordinals_keep_repeats_across_partitions(spark):
    ids = spark.createDataFrame([(f"C{i % 37:03d}",) for i in range(500)], "customer_id string")
    got = number_sorted(ids, "customer_id", partitions=7).orderBy("ordinal").collect()
    assert [r.ordinal for r in got] == list(range(500))
    assert [r.customer_id for r in got] == sorted(f"C{i % 37:03d}" for i in range(500))


def test_name_match_fans_out(spark):
    txns = spark.createDataFrame([("T1", " coastal order 1 "), ("T2", None), ("T3", "")],
                                 "transaction_id string, opportunity_name string")
    opps = spark.createDataFrame([("Coastal Order 1", "Prospecting", "O1", Decimal("5"), "A1"),
                                  ("COASTAL ORDER 1", "Closed Won", "O2", Decimal("6"), None),
                                  ("", "Closed Won", "O3", Decimal("7"), "A3")],
                                 "Name string, StageName string, OwnerId string, Amount decimal(18,2), AccountId string")
    from storelens.operators.joins import match_opportunities
    got = sorted((r.transaction_id, r.opportunity_owner_id) for r in match_opportunities(txns, opps).collect())
    assert got == [("T1", "O1"), ("T1", "O2"), ("T2", None), ("T3", None)]


def test_calendar(spark):
    cal = calendar.dim_calendar(spark)
    assert cal.count() == 4018
    row = cal.filter(F.col("date") == dt.date(2021, 1, 1)).first()
    assert (row.year, row.week_of_year, row.day_of_week, row.year_quarter) == (2021, 53, 6, "2021-Q1")
    assert cal.columns == calendar.CALENDAR_COLUMNS


def test_usd_text(spark):
    df = spark.createDataFrame([(Decimal("1234567.505"),), (Decimal("-1234.5"),), (None,)], "v decimal(20,3)")
    assert [r[0] for r in df.select(money.usd_text("v")).collect()] == ["$1,234,567.51", "$-1,234.50", None]


def test_dimensions_filter_exactly(spark):
    accounts = spark.createDataFrame([("A", "Yes"), ("B", "yes"), ("C", "YES "), ("D", None), ("A", "Yes")],
                                     "Id string, Active__c string")
    for c in gold.DIM_CUSTOMER_MAPPING.values():
        if c not in accounts.columns:
            accounts = accounts.withColumn(c, F.lit(None).cast("string"))
    assert sorted(r.customer_id for r in gold.dim_customer(accounts).collect()) == ["A", "A"]


def test_ordinals_follow_a_plain_sort(spark):
    ids = [f"C{(i * 7) % 53:03d}" for i in range(300)] + [None, "", "é"]
    found = gold.customer_ordinals(spark.createDataFrame([(i,) for i in ids], "customer_id string").repartition(5)).collect()
    assert [r.customer_id for r in sorted(found)] == sorted(ids, key=lambda i: (i is not None, i or ""))
    assert sorted(r.ordinal for r in found) == list(range(len(ids)))
    nobody = spark.createDataFrame([], "customer_id string")
    assert gold.customer_ordinals(nobody).collect() == []
