"""Every query with reference SQL returns exactly the SQL's rows, on clean and odd tables."""

from __future__ import annotations

import pytest

from tests.duck import assert_same_rows, duck_connection
from towerlens import jobs
from towerlens.reference_sql import reference_sql, sql_files

QUERIES = sorted(name for name in sql_files() if hasattr(jobs, f"{name}_job"))


def test_every_sql_file_has_a_job():
    assert set(sql_files()) <= {n[:-4] for n in dir(jobs) if n.endswith("_job")}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    result = getattr(jobs, f"{name}_job")(spark, tables_dir)
    expected = duck_connection(tables_dir).sql(reference_sql(name))
    assert_same_rows(result, expected, name)
