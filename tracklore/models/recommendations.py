"""Recommend road segments that a user has not driven yet.

Two segments are linked when users drive them consecutively. A candidate's score is the sum of its transition
shares from the segments the user has driven, so it reflects the behavior of other users on the same roads.
Linking only adjacent segments, rather than all co-occurring segments or users, keeps the cost linear in the
number of steps.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.models.evaluation import TEST_FROM, report_metrics
from tracklore.navigation.habits import count_segment_transitions
from tracklore.navigation.trips import driven_steps
from tracklore.operators.numbering import number_rows
from tracklore.operators.picks import top_n_per_group, with_group_share
from tracklore.schemas import USER_SEGMENT
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore

MODEL_NAME = "segment_recommendations"


def recommend_segments(
    trips: DataFrame,
    steps: DataFrame,
    store: TableStore,
    top_n: int = 10,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Recommend each user's top unseen segments, training on trips before ``test_from`` and evaluating on the rest."""
    train_trips = trips.filter(F.col("started_at") < test_from)
    test_trips = trips.filter(F.col("started_at") >= test_from)
    driven_segments = materialize(_get_driven_segments(train_trips, steps))
    popular_segments = materialize(_get_most_popular_unseen(driven_segments, top_n))
    adjacent_segments = (
        driven_segments.join(
            _compute_transition_shares(train_trips, steps), "segment_id"
        )
        .selectExpr("user_id", "onward AS segment_id", "share AS score")
        .join(driven_segments, USER_SEGMENT, "left_anti")
    )
    # Pad short lists with popular segments. They add nothing to the score, and their rank only breaks ties.
    fallback = popular_segments.selectExpr(
        *USER_SEGMENT, "0D AS score", "rank_no AS popularity"
    )
    candidates = adjacent_segments.unionByName(
        fallback, allowMissingColumns=True
    ).groupBy(USER_SEGMENT)
    scores = candidates.agg(
        F.round(F.sum("score"), 9).alias("score"),
        F.min("popularity").alias("popularity"),
    )
    top_segments = top_n_per_group(
        scores,
        ["user_id"],
        [F.desc("score"), F.asc_nulls_last("popularity"), "segment_id"],
        top_n,
    )
    recommendations = store.save(
        MODEL_NAME, top_segments.select("user_id", "rank_no", "segment_id", "score")
    )
    report_metrics(
        store,
        MODEL_NAME,
        _hits(
            recommendations, popular_segments, _get_driven_segments(test_trips, steps)
        ),
    )
    return recommendations


def _hits(
    recommendations: DataFrame, baseline: DataFrame, test_segments: DataFrame
) -> DataFrame:
    model_segments = recommendations.selectExpr(*USER_SEGMENT, "true AS by_model")
    hits = model_segments.union(baseline.selectExpr(*USER_SEGMENT, "false")).join(
        test_segments, USER_SEGMENT
    )
    return hits.selectExpr(
        "count_if(by_model) AS model_hits", "count_if(NOT by_model) AS baseline_hits"
    )


def _get_driven_segments(trips: DataFrame, steps: DataFrame) -> DataFrame:
    return (
        driven_steps(trips, steps.filter("segment_id IS NOT NULL"))
        .select(USER_SEGMENT)
        .distinct()
    )


def _compute_transition_shares(trips: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute each ``onward`` segment's ``share`` of a segment's user transitions, counting both directions."""
    bidirectional_expr = "stack(2, from_segment, to_segment, to_segment, from_segment) AS (segment_id, onward)"
    user_counts = materialize(
        count_segment_transitions(trips, steps)
        .selectExpr(bidirectional_expr)
        .groupBy("segment_id", "onward")
        .count()
    )
    return with_group_share(user_counts, ["segment_id"], "count", "share")


def _get_most_popular_unseen(driven_segments: DataFrame, top_n: int) -> DataFrame:
    """Return each user's ``top_n`` unseen segments, ranked by user count.

    For a user who drove k segments, these must be within the first k + top_n ranks, so only those are joined.
    """
    negated_user_counts = driven_segments.groupBy("segment_id").agg(
        (-F.count("*")).alias("fewer_users")
    )
    ranking = number_rows(
        negated_user_counts, ["fewer_users", "segment_id"], "place", start=1
    )
    candidate_ranks = driven_segments.groupBy("user_id").agg(
        F.explode(F.sequence(F.lit(1), F.count("*") + top_n)).alias("place")
    )
    unseen_segments = candidate_ranks.join(ranking, "place").join(
        driven_segments, USER_SEGMENT, "left_anti"
    )
    return top_n_per_group(unseen_segments, ["user_id"], ["place"], top_n)
