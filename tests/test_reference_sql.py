"""Each report equals its plain-SQL statement, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from shelfwise import jobs
from shelfwise import reference_sql
from shelfwise.sources.schema import TABLES

ORDERED = {
    "customers_by_spend": "total_spend",
    "dead_stock_by_value": "frozen_value",
    "category_performance": "revenue",
    "top_basket_pairs": "frequency",
}


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("report", reference_sql.reports())
def test_report_matches_its_sql(spark, folder, report):
    expected = [tuple(r) for r in _duck(folder).execute(reference_sql.statement(report)).fetchall()]
    df = getattr(jobs, report)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)
    if report in ORDERED:
        i = df.columns.index(ORDERED[report])
        values = [r[i] for r in got]
        present = [v for v in values if v is not None]
        assert present == sorted(present, reverse=True)
        assert all(v is None for v in values[len(present):])
