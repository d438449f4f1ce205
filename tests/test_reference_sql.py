"""Each job with reference SQL returns the rows that SQL states, at sf0.01."""

import pytest

from storelens import jobs
from storelens.plans.reference_sql import available, reference_sql
from tests.support import assert_same_rows, data_dir, duckdb_rows

# Estimates are checked against their error bounds elsewhere.
TOLERANCE = {}


@pytest.mark.parametrize("name", available())
def test_job_matches_reference(spark, name):
    source = data_dir("sf0.01")
    names, rows = duckdb_rows(source, reference_sql(name))
    df = getattr(jobs, name)(spark, source)
    assert sorted(df.columns) == sorted(names)
    assert_same_rows(df, names, rows, rel=TOLERANCE.get(name, 1e-9))
