"""Every query with a reference SQL definition must return the same results as that SQL."""

import pytest

from kith.queries import MODULES
from tests.helpers import assert_matches_sql

SQL_QUERY_CASES = [
    pytest.param(getattr(module, query_name), sql, id=query_name)
    for module in MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
    for query_name in [name.removesuffix("_SQL").lower()]
]


@pytest.mark.parametrize(("query", "sql"), SQL_QUERY_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
