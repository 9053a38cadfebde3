"""Validate a named query against its reference SQL, or its brute-force check if it has no SQL."""

from ordertide.plans.catalog import get_named_queries, get_reference_sql
from tests import brute_force
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_records,
)

QUERIES = get_named_queries()


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    reference_sql = get_reference_sql(QUERIES[name])
    with connect_duckdb(data_dir) as db:
        if reference_sql:
            assert_same_rows(result_df, db.sql(reference_sql))
        else:
            getattr(brute_force, name)(collect_records(result_df), db)
    assert not result_df.isEmpty()
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Cartesian", "NestedLoopJoin", "Python")
    )
