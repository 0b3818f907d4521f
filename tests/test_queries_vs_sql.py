"""Each query beside a ``<NAME>_SQL`` constant must match DuckDB running that SQL.

Run on the smallest scale and on the table copy with NULLs, repeated rows and
repeated keys.
"""

import importlib
import inspect
import os
import pkgutil

import pytest

import rowsmith.plans
from tests.conftest import data_root
from tests.sqlcheck import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark


def _pairs():
    out = []
    for info in pkgutil.iter_modules(rowsmith.plans.__path__):
        mod = importlib.import_module(f"rowsmith.plans.{info.name}")
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and isinstance(value, str):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None and inspect.isfunction(fn):
                    out.append(pytest.param(fn, value, id=f"{info.name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", PAIRS)
def test_query_matches_sql(spark, fn, sql, folder):
    base = os.path.join(data_root(), folder)
    got = rows_of_spark(fn(spark, base))
    want = rows_of_duckdb(duckdb_over(base), sql)
    assert_same_rows(got, want, fn.__name__)
