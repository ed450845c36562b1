"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from tests.support import assert_same_rows, override_hot_key_threshold, run_named_sql
from tracklore.catalog import all_queries
from tracklore.schemas import MODE_LABELS, TRACK_POINTS
from tracklore.sources.tables import empty_table, table_path
from tracklore.statements import has_statement

QUERIES = {name: query for name, query in all_queries().items() if has_statement(name)}

ORDERED_QUERIES = [
    "label_asof_match",
    "silver_traces",
    "mode_legs",
    "speed_summary",
    "similar_tracks_approx",
    "breadcrumb_clean",
    "route_adherence",
    "planned_route_assembly",
    "usual_route_variants",
    "turn_choice_shares",
]


@pytest.mark.parametrize("name", ["layer_counts", "speed_summary", "travel_totals"])
def test_reports_on_empty_tables_keep_their_fixed_rows(spark, tmp_path, name):
    for table in (TRACK_POINTS, MODE_LABELS):
        empty_table(spark, table).write.parquet(table_path(str(tmp_path), table))
    assert_same_rows(
        QUERIES[name](spark, str(tmp_path)), run_named_sql(name, str(tmp_path))
    )
