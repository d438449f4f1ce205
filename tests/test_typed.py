"""Typed columns found in files: nothing is lost, whatever the order of loads. The values are made up for the test."""

from pyspark.sql import functions as F

from storelens.sources.typed import TypedTable

SCHEMA = "a string, b string, c string, n int"
FIRST = [("1", "01-Feb-2024 01.02.03 PM", None, 1), (" 02 ", None, "", 1), ("+3", " ", None, 1)]
SECOND = [("1.50", "02-Feb-2024 12.00.00 AM", None, 2), ("", None, " ", 2)]
THIRD = [(" n/a ", "03-Feb-2024 12.00.00 AM", "7", 3), ("99999999999999999999999", None, None, 3)]


def test_types_widen_and_text_survives(spark, scratch):
    table = TypedTable(spark, f"{scratch}/t", ["a", "b", "c"])
    made = lambda rows: spark.createDataFrame(rows, SCHEMA)
    table.load(made(FIRST), "1")
    found = table.read()
    assert found.dtypes == [("a", "bigint"), ("b", "timestamp"), ("c", "string"), ("n", "int")]
    assert sorted(r.a for r in found.collect()) == [1, 2, 3]
    table.load(made(SECOND), "2")
    assert dict(table.read().dtypes)["a"] == "decimal(38,6)"
    table = TypedTable(spark, f"{scratch}/t", ["a", "b", "c"])
    for _ in range(2):  # a repeated load replaces itself
        table.load(made(THIRD), "3")
    found = table.read()
    assert [t for _, t in found.dtypes] == ["string", "timestamp", "bigint", "int"]
    assert sorted(repr(r.a) for r in found.collect()) == sorted(repr(r[0]) for r in FIRST + SECOND + THIRD)
    assert found.where(F.col("b") == F.lit("2024-02-01 13:02:03").cast("timestamp")).count() == 1
    changes = {(r.load, r.column_name): (r.previous_type, r.value_type, r.misfit_rows)
               for r in table.types().where("value_type IS DISTINCT FROM previous_type").collect()}
    assert changes == {("1", "a"): (None, "integer", None), ("1", "b"): (None, "timestamp", None), ("2", "a"): ("integer", "decimal", 1),
                       ("3", "a"): ("decimal", "string", 1), ("3", "c"): (None, "integer", None)}
    whole = TypedTable(spark, f"{scratch}/whole", ["a", "b", "c"])
    whole.load(made(FIRST + SECOND + THIRD), "1")
    assert whole.read().dtypes == found.dtypes
