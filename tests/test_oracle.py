"""Every query with reference SQL equals that SQL run by DuckDB over the same tables."""

import importlib
import os

import pytest

from tests.oracle import compare, duck

MODULES = ["labels", "evaluation", "selection", "state", "history", "frames", "augmentation"]
CASES = [(m, name) for m in MODULES for name in importlib.import_module(f"voxspark.plans.{m}").SQL]


@pytest.fixture(scope="module")
def cons(data_root):
    return {d: duck(os.path.join(data_root, d)) for d in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[f"{m}.{n}" for m, n in CASES])
def test_query_equals_sql(spark, data_root, cons, folder, module, name):
    mod = importlib.import_module(f"voxspark.plans.{module}")
    root = os.path.join(data_root, folder)
    compare(getattr(mod, name)(spark, root), cons[folder], mod.SQL[name])
