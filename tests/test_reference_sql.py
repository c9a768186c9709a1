"""Every job that has reference SQL returns the same rows as that SQL, on two table sets."""

from __future__ import annotations

import pytest

from civicmart import jobs
from civicmart.plans.reference import reference_sql
from tests.compare import assert_same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, SQL[name], folder, columns=df.columns)
