"""Published tables and views are read by name and replaced by each refresh."""

from storelens import jobs
from tests.support import data_dir


def test_gold_catalog(spark):
    source = data_dir("sf0.001")
    found = {r.object_name: r for r in jobs.publish_gold_catalog(spark, source).collect()}
    assert {n: r.object_type for n, r in found.items()} == {
        "dim_calendar": "table", "fact_sales": "table", "dim_customer": "view", "dim_product": "view", "fact_inventory": "view"}
    star = jobs._star(spark, source)
    for name, row in found.items():
        expected = getattr(star, name)
        assert (row.row_count, row.column_count) == (expected.count(), len(expected.columns))
