"""Check that exact queries return the same columns, types and rows as their DuckDB reference SQL."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from swipelink.operators.coverage import list_days
from tests.helpers import rows

# Together, these queries cover every code path specific to dense inputs.
DENSITY_SENSITIVE_QUERIES = [
    "ambiguous_matches",
    "late_row_match_changes",
    "link_kiosk_entries",
    "match_all_feeds",
    "match_nearest_in_time",
    "threshold_band_sweep",
    "time_band_join",
    "top_candidates",
    "unmatched_entry_reasons",
]


def normalize_for_comparison(table: pa.Table) -> pa.Table:
    """Round mean_score, which depends on summation order. All other scores must match exactly."""
    if "mean_score" not in table.column_names:
        return table
    return table.set_column(
        table.column_names.index("mean_score"),
        "mean_score",
        pc.round(table["mean_score"], 8),
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(expected) > 0
    assert rows(normalize_for_comparison(actual)) == rows(
        normalize_for_comparison(expected)
    )


def test_list_days_is_sorted_and_complete(spark, query, sql):
    assert query("list_days").to_pylist() == sql("list_days").to_pylist()
    ten_years = spark.range(3653).selectExpr("DATE '2025-12-31' - int(id) AS entry_day")
    days = list_days(ten_years).toArrow()["entry_day"].to_pylist()
    assert len(days) == 3653 and days == sorted(days)
