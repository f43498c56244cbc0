"""Every query that has an SQL statement of its result is compared with DuckDB over the
same source tables, on the small scale and on the copy with nulls and repeated rows."""

import importlib
import os

import pytest

from oracle import assert_same_bag

MODULES = ["star_tables", "customers", "sellers", "sales", "orders", "payments", "reviews",
           "geography", "quality", "star_queries", "files"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"sales_mart.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower()))
    return out


CASES = _cases()


def test_every_module_has_cases():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query", CASES)
def test_query_matches_sql(spark, data_root, folder, module, query):
    mod = importlib.import_module(f"sales_mart.plans.{module}")
    src = os.path.join(data_root, folder)
    df = getattr(mod, query)(spark, src)
    assert_same_bag(df, src, getattr(mod, query.upper() + "_SQL"))
