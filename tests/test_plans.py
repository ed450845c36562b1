"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tests.support import explain_plan, settings
from tracklore.catalog import all_queries
from tracklore.plans.archived import ArchivedLogs
from tracklore.plans.gold import GOLD
from tracklore.session import MAX_BROADCAST_ROWS


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["track_bounds", "gap_split_trips", "breadcrumb_clean"]
)
def test_cleaning_and_per_track_analysis_use_one_shuffle_and_no_python_udfs(
    spark, sample, name
):
    plan = explain_plan(all_queries()[name](spark, sample))
    assert count_shuffles(plan) == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_scan_prunes_columns_and_pushes_down_coordinate_filters(spark, sample):
    plan = explain_plan(all_queries()["track_bounds"](spark, sample))
    assert "altitude_feet" not in re.search("ReadSchema: .*", plan).group()
    assert "latitude,-90.0" in re.search("PushedFilters: .*", plan).group()


def test_mode_labelling_does_not_shuffle_track_points(spark, sample):
    plan = explain_plan(ArchivedLogs(spark, sample, with_modes=True).bronze)
    assert not re.search(r"\) Exchange\nInput .*latitude", plan)


@pytest.mark.parametrize(
    "name",
    [
        "match_places",
        "overlapping_places",
        "route_adherence",
        "breadcrumb_segment_match",
        "mode_legs",
    ],
)
def test_spatial_and_interval_joins_stay_equi_joins_when_broadcast_is_disabled(
    spark, sample, name
):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, MAX_BROADCAST_ROWS: -1}
    ):
        assert not re.search(
            "Broadcast|Cartesian", explain_plan(all_queries()[name](spark, sample))
        )
