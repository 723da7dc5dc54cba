"""Each query with a DuckDB statement must return the same rows as that statement.

Queries pair by name: ``<name>_job`` in a plans module and ``<NAME>_SQL`` beside it.
They run on the sf0.01 tables and on the small table copy with odd rows.
"""

import importlib

import pytest

from tests.oracle import assert_same, duck_connection

MODULES = ["cases", "market", "text", "drift", "classify", "records", "forecast"]


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"sextant.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                out.append(pytest.param(mod, name, id=f"{mod_name}.{name}"))
    return out


_cons = {}


def _con(path):
    if path not in _cons:
        _cons[path] = duck_connection(path)
    return _cons[path]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("mod,name", _pairs())
def test_matches_sql(spark, sf_dir, odd_dir, mod, name, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    job = getattr(mod, f"{name}_job")
    sql = getattr(mod, f"{name.upper()}_SQL")
    assert_same(job(spark, data_dir), _con(data_dir), sql)
