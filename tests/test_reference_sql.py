"""Every report that has reference SQL beside it matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import duckdb_rows, spark_rows
from tidemark.plans import events_view, ledger_reports, log_reports, timed_ledger_reports

MODULES = [log_reports, ledger_reports, timed_ledger_reports, events_view]


def _pairs():
    for mod in MODULES:
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and isinstance(value, str):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, value, id=f"{mod.__name__.rsplit('.', 1)[1]}.{fn.__name__}")


@pytest.mark.parametrize("fn,sql", list(_pairs()))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    df = fn(spark, folder)
    assert spark_rows(df) == duckdb_rows(sql, folder, df.columns)
