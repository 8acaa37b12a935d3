"""Every job with reference SQL returns exactly the rows DuckDB computes from
the same tables, on the regular tables and on the small odd copy (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from keyflow.plans import bank, colors, logs, orders, text, users

from .conftest import duck_rows, spark_rows

MODULES = [text, bank, colors, users, orders, logs]

CASES = [
    (module, name[: -len("_SQL")].lower(), name)
    for module in MODULES
    for name in sorted(vars(module))
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[: -len("_SQL")].lower())
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_equals_reference_sql(spark, data_root, folder, module, job, sql):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    got = spark_rows(getattr(module, job)(spark, tables))
    expected = duck_rows(tables, getattr(module, sql))
    assert len(got) == len(expected)
    assert got == expected
