"""Check that every query with reference SQL returns the same result as that SQL."""

import importlib
import pkgutil
import re

import pytest

from tests.support import assert_same_rows, get_physical_plan, run_sql
from txnrisk import queries

# These queries round to the nearest cent, so values near half a cent may round either way.
CENT_TOLERANCE_QUERIES = ("describe_money", "profile_compare")
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, query in members.items():
            sql = members.get(f"{name.upper()}_SQL")
            if sql and getattr(query, "__module__", None) == module_info.name:
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("snapshot", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, capsys, query, sql, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    result_df = query(spark, data_dir)
    assert not SLOW_OPERATORS.search(get_physical_plan(result_df, capsys))

    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows > 0
    tolerance = 0.0101 if query.__name__ in CENT_TOLERANCE_QUERIES else 1e-9
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), tolerance)
