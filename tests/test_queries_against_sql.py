"""Every query with a reference SQL implementation returns the same rows as that SQL."""

import json
from importlib import import_module
from importlib.util import find_spec

import pytest

from assaylake import schemas
from assaylake.queries.directory import all_queries
from assaylake.reports.sales import abc_classes
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    fetch_sql_rows,
    collect_sorted_values,
)
from tests.frames import curated, create_df


def _get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if _get_reference_sql(query)
}


def _normalize_raw_records(rows: list[dict]) -> list[dict]:
    """Re-serialize `raw_record`, since Spark and DuckDB use different JSON escaping and number formats."""
    for row in rows:
        if "raw_record" in row:
            row["raw_record"] = json.dumps(
                json.loads(row["raw_record"], parse_constant=str)
            )
    return rows


def _assert_matches_sql(spark, query_name: str, data_dir: str) -> int:
    query = QUERIES_WITH_SQL[query_name]
    expected = fetch_sql_rows(connect_duckdb(data_dir), _get_reference_sql(query))
    assert_same_rows(
        _normalize_raw_records(collect_rows(query(spark, data_dir))),
        _normalize_raw_records(expected),
    )
    return len(expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert _assert_matches_sql(spark, name, data_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    _assert_matches_sql(spark, name, empty_dir)


def test_abc_classes_handles_large_amounts_or_raises_on_overflow(spark):
    def get_abc_classes(amount: float) -> list[tuple]:
        orders = [curated("O1", order_amount=amount), curated("O2", product_id="P2")]
        return collect_sorted_values(
            abc_classes(create_df(spark, schemas.CURATED_ORDERS, orders)),
            "abc_class",
            "cumulative_share",
        )

    assert get_abc_classes(1e30) == [("A", 1.0), ("C", 1.0)]
    with pytest.raises(Exception, match="too large"):
        get_abc_classes(1e300)
