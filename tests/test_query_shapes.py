"""Schema and key uniqueness checks for queries that are otherwise only tested component by component."""

import pytest

from tracklore.catalog import all_queries
from tracklore.models.route_costs import WEIGHT_COLUMNS
from tracklore.schemas import LINE


def double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


STEP = f"struct<step_index:smallint,segment_id:string,maneuver:string,geometry:{LINE},distance_meters:decimal(8,2)>"

# Query name -> (DDL of the key columns, DDL of the remaining columns).
EXPECTED_SCHEMAS = {
    "plan_deviations": (
        "user_id string, segment_id string",
        "planned_trips bigint, skipped_trips bigint, unplanned_trips bigint",
    ),
    "next_turn_model": (
        "source_file string, point_index bigint",
        "user_id string, actual string, "
        + double_columns_ddl("p_left", "p_straight", "p_right", "p_u_turn"),
    ),
    "cross_user_evaluation": (
        "fold int",
        "user_count bigint, example_count bigint, "
        + double_columns_ddl("baseline_log_loss", "model_log_loss"),
    ),
    "personal_turn_model": (
        "user_id string",
        "train_examples bigint, test_examples bigint, "
        + double_columns_ddl("general_log_loss", "personal_log_loss"),
    ),
    "destination_model": (
        "trip_id string",
        "user_id string, actual_place_id string, baseline_place_id string, predicted_place_id string",
    ),
    "step_sentiment_model": (
        "step_id string, user_id string",
        "liked boolean, p_liked double",
    ),
    "trip_duration_model": (
        "trip_id string",
        "user_id string, planned_s bigint, actual_s double, predicted_s double",
    ),
    "segment_recommendations": (
        "user_id string, rank_no int",
        "segment_id string, score double",
    ),
    "route_cost_weights": (
        "user_id string",
        "choice_count bigint, " + double_columns_ddl(*WEIGHT_COLUMNS),
    ),
    "habit_routes": (
        "trip_id string",
        "user_id string, cost double, shortest_m double, segment_ids array<string>",
    ),
    "route_generation_run": (
        "trip_id string",
        "user_id string, origin_place_id string, dest_place_id string, source_route_id string, cost double, "
        f"steps array<{STEP}>, behavior_match_score decimal(4,3)",
    ),
}


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_has_expected_schema_and_unique_key(spark, sample, name):
    key_ddl, value_ddl = EXPECTED_SCHEMAS[name]
    result = all_queries()[name](spark, sample)
    assert ", ".join(map(" ".join, result.dtypes)) == f"{key_ddl}, {value_ddl}"
    keys = [row[: len(key_ddl.split(", "))] for row in result.collect()]
    assert len(keys) == len(set(keys)) > 0
