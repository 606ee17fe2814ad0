"""Every job with a SQL file beside it must match DuckDB on the same tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import spendlens.plans as plans_pkg
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck, sql_files


def job(name: str):
    for mod in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"spendlens.plans.{mod.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


SQL = sql_files()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb(spark, name, dataset):
    data_dir = sf_dir(dataset)
    got = job(name)(spark, data_dir).toPandas()
    want = duck(data_dir, SQL[name])
    assert_same(got, want)
