"""Every job with a SQL statement of its result returns exactly that statement's rows, on the sample and on the odd tables."""

import os

import pytest

import sql_compare
from duesight.plans import jobs, sql_checks

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(sql_checks) if n.endswith("_SQL"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, sql_compare.duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_sql_statement(spark, tables, name):
    root, con = tables
    df = getattr(jobs, name)(spark, root)
    problem = sql_compare.diff(df, con, getattr(sql_checks, name.upper() + "_SQL"))
    assert problem is None, problem
