"""Every job that has a SQL statement returns the same rows as DuckDB running it."""

import os

import pytest

from ripewatch.plans import jobs
from ripewatch.plans import sql as statements
from tests.compare import assert_same
from tests.conftest import data_dir

NAMES = statements.available()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, root, statements.statement(name))
