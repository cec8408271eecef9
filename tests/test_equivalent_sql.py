"""Tests that every query with a SQL equivalent returns the same result as that SQL."""

import pytest

from farelake.catalog import get_equivalent_sql, discover_queries
from tests.support import assert_same_table, run_sql, collect_tuples

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}

ORDERED_QUERIES = {
    "airport_pickups",
    "card_tip_rate",
    "column_storage",
    "congestion_fee_by_month",
    "negatives_by_payment_type",
    "nulls_by_payment_type",
    "revenue_by_year",
    "same_month_across_years",
    "schema_drift_census",
    "top_pickup_zones",
    "trips_by_borough",
    "trips_by_hour",
    "trips_by_month",
    "trips_by_year",
    "weekday_hour_heatmap",
    "yearly_report_from_rollup",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    actual = QUERIES_WITH_SQL[name](spark, data_dir).toArrow()
    expected = run_sql(get_equivalent_sql(QUERIES_WITH_SQL[name]), data_dir)
    assert_same_table(actual, expected)
    if name in ORDERED_QUERIES:
        assert collect_tuples(actual) == collect_tuples(expected)
