"""Every query with a reference statement returns exactly its rows."""

import importlib
import inspect

import pytest

from tests.support import compare, duckdb_for
from trendlake.plans.reference_sql import available, reference_sql

MODULES = ["pipelines", "reports", "categories", "notices", "quality", "approx", "maintenance", "arrivals", "removals", "tags", "repairs", "reconciliation", "changes"]


def _queries():
    found = {}
    for m in MODULES:
        mod = importlib.import_module(f"trendlake.plans.{m}")
        for name, fn in vars(mod).items():
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


QUERIES = _queries()


def test_every_reference_has_a_query():
    assert set(available()) <= set(QUERIES)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    ok, msg = compare(QUERIES[name](spark, folder), duckdb_for(folder), reference_sql(name))
    assert ok, msg


@pytest.fixture(scope="module")
def empty_tables(data_root):
    """The raw tables with their schemas and no rows."""
    import tempfile

    import pyarrow.parquet as pq

    from tests.support import RAW_TABLES

    folder = tempfile.mkdtemp(prefix="trendlake-empty-")
    for t in RAW_TABLES:
        table = pq.read_table(f"{data_root}/sf0.001/{t}.parquet")
        pq.write_table(table.slice(0, 0), f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("name", available())
def test_query_on_empty_tables(spark, empty_tables, name):
    ok, msg = compare(QUERIES[name](spark, empty_tables), duckdb_for(empty_tables), reference_sql(name))
    assert ok, msg
