"""Every job that has a SQL statement of its result must match DuckDB on the same tables.

Jobs are found by convention: a module-level ``FOO_SQL`` constant in a ``ferrule.plans``
module states the result of the function ``foo`` in the same module.
"""

import importlib
import pkgutil

import pytest

import ferrule.plans
from tests.oracle import assert_same


def _pairs():
    for info in pkgutil.iter_modules(ferrule.plans.__path__):
        module = importlib.import_module(f"ferrule.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL"):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(module, attr), id=f"{info.name}.{fn.__name__}")


PAIRS = list(_pairs())


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_small(spark, small_dir, fn, sql):
    assert_same(fn(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)
