"""Compare queries with the DuckDB SQL that states their result."""

import pytest

from starloom.plans import queries, scenarios
from starloom.plans.oracle import oracle_queries
from tests.compare import duck_connection, normalised

# Queries whose functions live in the library under another name.
_RENAMED = {"sales_report": scenarios.sales_report_query, "load_core": scenarios.load_core_query}


def _library_query(name):
    if name in _RENAMED:
        return _RENAMED[name]
    for module in (queries, scenarios):
        if hasattr(module, name):
            return getattr(module, name)
    return None


CASES = sorted(n for n in oracle_queries() if _library_query(n) is not None)


@pytest.fixture(scope="module")
def duck(small_tables):
    return duck_connection(small_tables)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, small_tables, duck, name):
    got = normalised(_library_query(name)(spark, small_tables).collect())
    expected = normalised(duck.execute(oracle_queries()[name]).fetchall())
    assert got == expected
