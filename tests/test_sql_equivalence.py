"""Every query that has an SQL statement of its result agrees with DuckDB
running that statement over the same tables, on the regular tables and on
the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from shopsight.plans import customers, jobs, payments, risk_models, sales, screening
from tests.conftest import assert_same_rows, duck_over

MODULES = (sales, payments, customers, jobs, screening, risk_models)

CASES = [
    (module, name)
    for module in MODULES
    for name in sorted(vars(module))
    if not name.startswith("_")
    and callable(getattr(module, name))
    and hasattr(module, f"{name.upper()}_SQL")
    and getattr(getattr(module, name), "__module__", "") == module.__name__
]


def test_cases_are_found():
    assert len(CASES) >= 45


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, data_root, dataset, module, name):
    data_dir = f"{data_root}/{dataset}"
    df = getattr(module, name)(spark, data_dir)
    assert_same_rows(df, duck_over(data_dir), getattr(module, f"{name.upper()}_SQL"))
