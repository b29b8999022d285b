"""Tests that each query with a DuckDB reference statement returns the same result as that SQL."""

import importlib
import pkgutil

import pytest

from sidewise import queries
from tests.support import assert_same_table


def _pair_queries_with_sql():
    """Pair each query with the uppercase constant of the same name in its ``_sql`` module."""
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for module_name in sorted(
        name for name in module_names if f"{name}_sql" in module_names
    ):
        query_module = importlib.import_module(f"{queries.__name__}.{module_name}")
        sql_module = importlib.import_module(f"{query_module.__name__}_sql")
        for name, query in vars(query_module).items():
            is_query = getattr(query, "__module__", None) == query_module.__name__
            if is_query and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(
    ("result", "statement"), list(_pair_queries_with_sql()), indirect=["result"]
)
def test_query_matches_reference_sql(result, tables, statement):
    assert_same_table(result, tables.arrow(statement))
